"""Near-duplicate clustering: LSH banding finds candidates, and exact Jaccard similarity on shingle sets verifies them.

A bucket holds the documents that share one band. Its pairs are never materialized, regardless of its size:
1. Documents with identical shingle sets are deduplicated before the search.
2. Each bucket member is compared with the bucket's representative, which clusters close copies in linear time.
3. If the other members still span several components, the bucket is split into tiles of bounded size, in which members
   outside the largest component are compared with all others. Buckets are not capped, so no candidate edge is lost.
   Only this step costs O(outside members * members), distributed over the tiles; members that cannot match are pruned.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from metercast.llm.batches import (
    to_list_array,
    map_groups,
    map_texts,
    counts_to_offsets,
)
from metercast.llm.components import component_labels, connected_components
from metercast.llm.sketching import (
    compute_band_keys,
    build_shingle_sets,
    compute_similarity_sketches,
    max_band_width,
)
from metercast.llm.sparse_joins import (
    sparse_semi_join,
    filter_possible_matches,
    sparse_anti_join,
)
from metercast.operators.frames import with_columns_no_pushdown, repartition_if_small
from metercast.operators.joins import join_balanced
from metercast.sources.scratch import materialize_as_parquet

# Target load per block; a tile is a pair of blocks. A document's load is its shingle count plus `DOCUMENT_LOAD`.
BLOCK_LOAD = 500_000
DOCUMENT_LOAD = 500
# Minimum bucket size at which it is worth pruning members that cannot match any other.
CROWDED_BUCKET = 100


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents are linked if their sets of `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    The bands are chosen so that the false negative probability is at most `max_miss` for a pair at the threshold,
    and much lower for more similar pairs. Shingles are compared by 64-bit fingerprints.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 256
    max_miss: float = 1e-5

    def links(
        self, n_shared: Column | np.ndarray, n_together: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold in integer arithmetic, given the intersection size and the sum of set sizes."""
        threshold = Fraction(str(self.threshold))
        return threshold.denominator * n_shared >= threshold.numerator * (
            n_together - n_shared
        )

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = build_shingle_sets(batch["text"], self.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles)
            for shingles in np.split(sets.elements, counts_to_offsets(sets.sizes)[1:-1])
        ]
        band_width = max_band_width(self.sketch_size, self.threshold, self.max_miss)
        keys = compute_band_keys(
            compute_similarity_sketches(sets, self.sketch_size), band_width
        ).view(np.int64)
        columns = [
            batch["doc_id"],
            sets.sizes,
            digests,
            to_list_array(keys.reshape(-1), np.full(len(keys), keys.shape[1])),
        ]
        return pa.record_batch(columns, ["doc_id", "n_shingles", "set", "buckets"])

    def shingle(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        elements, sizes = build_shingle_sets(batch["text"], self.shingle_words)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": to_list_array(elements.view(np.int64), sizes),
            }
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare each probe row with all other rows in the tile and return only the edges that merge two components."""
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        unique_shingles, codes = np.unique(
            shingles.flatten().to_numpy(), return_inverse=True
        )
        offsets = counts_to_offsets(sizes)
        labels = tile["label"].to_numpy().copy()
        edges = []
        for probe in np.flatnonzero(tile["probes"].to_numpy()):
            in_probe = np.zeros(len(unique_shingles), bool)
            in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
            n_shared = np.add.reduceat(in_probe[codes], offsets[:-1], dtype=np.int64)
            matched_labels = np.unique(
                labels[
                    self.links(n_shared, sizes + sizes[probe])
                    & (labels != labels[probe])
                ]
            )
            edges += [(labels[probe], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[probe]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"one": src, "other": dst})


def cluster_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `n_shingles`, `component_id` and a `kept` flag for each row of `documents` (`doc_id`, `text`).

    The component id is the smallest id in the connected component, and that document is kept. A-Z are lowercased.
    Null texts and texts without words match nothing. Rows with a null id also match nothing and are kept with a null
    component. Rows that share an id are treated as one document with the edges of all their texts.
    """
    doc_id = col("doc_id")
    texts = documents.select(doc_id.cast("long"), "text")
    sketches = _sketch_documents(texts, settings)
    components = _find_components(texts, sketches, settings).withColumnRenamed(
        "node", "doc_id"
    )
    component = coalesce("component", doc_id)
    return sketches.join(components, "doc_id", "left").select(
        doc_id,
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(doc_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the documents that `cluster_near_duplicates` keeps, with all columns, by anti-joining the duplicate ids."""
    texts = documents.select(col("doc_id").cast("long"), "text")
    components = _find_components(texts, _sketch_documents(texts, settings), settings)
    duplicate_ids = materialize_as_parquet(
        components.filter(col("node") != col("component")).select("node")
    )
    return sparse_anti_join(
        documents, [documents["doc_id"].cast("long")], duplicate_ids
    )


def _sketch_documents(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute each text's shingle count, shingle `set` digest and LSH `buckets`, and assign a unique `row` id."""
    schema = "doc_id long, n_shingles long, set binary, buckets array<long>"
    sketches = map_texts(repartition_if_small(texts), settings.sketch, schema)
    return materialize_as_parquet(
        sketches.withColumn("row", monotonically_increasing_id())
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Map each document that has an edge (`node`) to the smallest id in its connected component (`component`)."""
    doc_id = col("doc_id")
    eligible = sketches.filter(doc_id.isNotNull() & (col("n_shingles") > 0))

    duplicates = materialize_as_parquet(_find_identical_sets(eligible))
    members = materialize_as_parquet(
        _bucket_members(
            sparse_anti_join(eligible, [col("row")], duplicates.select("row"))
        )
    )
    candidates = filter_possible_matches(
        texts, [doc_id], members.select("doc_id")
    ).distinct()
    shingle_sets = materialize_as_parquet(
        map_texts(candidates, settings.shingle, "doc_id long, shingles array<long>")
    )

    components = materialize_as_parquet(
        component_labels(_edges_to_representative(members, shingle_sets, settings))
    )
    cross_edges = _cross_component_edges(members, components, shingle_sets, settings)
    return connected_components(
        components.union(cross_edges).union(duplicates.select("doc_id", "first_id"))
    )


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return the rows that duplicate an earlier row's shingle set, with the first such row's id as `first_id`."""
    groups = sketches.groupBy("set").agg(
        F.min(struct("doc_id", "row")).alias("first"), count("*").alias("n_rows")
    )
    duplicate_sets = materialize_as_parquet(groups.filter(col("n_rows") > 1))
    matches = join_balanced(
        sketches.select("row", "doc_id", "set"),
        duplicate_sets,
        ["set"],
        sizes=duplicate_sets,
    )
    return matches.filter(col("row") != col("first.row")).selectExpr(
        "row", "doc_id", "first.doc_id AS first_id"
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of all buckets with more than one row, deduplicating buckets with identical membership."""
    entries = sketches.select(
        "row", "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("n_rows"),
        bit_xor(xxhash64("row")).alias("roster"),
    )
    by_membership = buckets.filter(col("n_rows") > 1).groupBy(
        "first_id", "n_rows", "roster"
    )
    unique_buckets = materialize_as_parquet(
        by_membership.agg(F.min("bucket").alias("bucket")).drop("roster")
    )
    candidates = filter_possible_matches(
        entries.drop("row"), [col("bucket")], unique_buckets.select("bucket")
    )
    return join_balanced(candidates, unique_buckets, ["bucket"], sizes=unique_buckets)


def _edges_to_representative(
    members: DataFrame, shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    pairs = materialize_as_parquet(
        members.filter(col("doc_id") != col("first_id"))
        .select("doc_id", "first_id")
        .distinct()
    )
    pair_counts = pairs.groupBy("first_id").agg(count("*").alias("n_rows"))
    first_sets = filter_possible_matches(
        shingle_sets, [col("doc_id")], pairs.select("first_id")
    ).toDF("first_id", "first_shingles")
    overlaps = with_columns_no_pushdown(
        join_balanced(
            pairs.join(shingle_sets, "doc_id"),
            first_sets,
            ["first_id"],
            sizes=pair_counts,
        ),
        n_shared=size(array_intersect("shingles", "first_shingles")).cast("long"),
        n_together=size("shingles").cast("long") + size("first_shingles"),
    )
    return overlaps.filter(settings.links(col("n_shared"), col("n_together"))).select(
        "doc_id", "first_id"
    )


def _cross_component_edges(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Return the edges between components that share a bucket, as pairs of component labels."""
    doc_id = col("doc_id")
    is_large_bucket = col("n_rows") >= CROWDED_BUCKET
    remaining = members.filter((col("n_rows") > 2) & (doc_id != col("first_id")))
    isolated = _find_isolated_documents(
        sparse_semi_join(
            shingle_sets,
            [doc_id],
            remaining.filter(is_large_bucket).select(doc_id).distinct(),
        ),
        settings,
    )
    candidates = remaining.join(
        isolated, (doc_id == col("loner")) & is_large_bucket, "left_anti"
    )
    label = coalesce("label", doc_id).alias("label")
    load = (col("n_shingles") + DOCUMENT_LOAD).alias("load")
    labelled = candidates.join(
        components.toDF("doc_id", "label"), "doc_id", "left"
    ).select("bucket", doc_id, label, load)
    tiles = _expand_block_pairs(
        _assign_blocks(materialize_as_parquet(labelled)).join(shingle_sets, "doc_id")
    )
    return map_groups(
        tiles, ["bucket", "row", "column"], settings.link_tile, "one long, other long"
    )


def _find_isolated_documents(
    shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the documents with too many unshared shingles to reach the threshold with any other in `shingle_sets`.

    Pruning them avoids all-pairs comparisons among documents that share a template but differ in content.
    """
    exploded = shingle_sets.select(
        "doc_id",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    doc_frequencies = exploded.groupBy("shingle").agg(
        count("*").alias("n_holders"),
        F.min("doc_id").alias("loner"),
        F.min("size").alias("size"),
    )
    unshared_counts = (
        doc_frequencies.filter(col("n_holders") == 1).groupBy("loner", "size").count()
    )
    max_overlap = col("size") - col("count")
    return unshared_counts.filter(
        ~settings.links(max_overlap, col("size") + max_overlap)
    ).select("loner")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition multi-component buckets into outer blocks (smaller components), then inner blocks (the largest).

    A bucket that fits into one block is not split.
    """
    by_component = members.groupBy("bucket", "label").agg(
        F.sum("load").alias("load"), count("*").alias("n_rows")
    )
    total_load = F.sum("load")
    largest_load = F.max("load")
    buckets = by_component.groupBy("bucket").agg(
        F.max(struct("load", "label"))["label"].alias("largest"),
        ceil((total_load - largest_load) / BLOCK_LOAD).alias("outer_blocks"),
        when(total_load > BLOCK_LOAD, ceil(largest_load / BLOCK_LOAD))
        .otherwise(0)
        .alias("inner_blocks"),
        F.sum("n_rows").alias("n_rows"),
    )
    mixed_buckets = materialize_as_parquet(buckets.filter(col("outer_blocks") > 0))
    outside_largest = col("label") != col("largest")
    doc_hash = xxhash64("doc_id")
    inner_block = col("outer_blocks") + pmod(doc_hash, "inner_blocks")
    block = when(
        outside_largest | (col("inner_blocks") == 0), pmod(doc_hash, "outer_blocks")
    ).otherwise(inner_block)
    mixed_members = join_balanced(
        members, mixed_buckets, ["bucket"], sizes=mixed_buckets
    )
    return mixed_members.withColumns({"is_outsider": outside_largest, "block": block})


def _expand_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each outer block with every block in its bucket. Inner blocks share a component, so their pairs are skipped."""
    block = col("block")
    other_block = col("other_block")
    outer_blocks = col("outer_blocks")
    n_pairs = outer_blocks + when(block < outer_blocks, col("inner_blocks")).otherwise(
        0
    )
    return members.withColumn(
        "other_block", explode(sequence(lit(0), n_pairs - 1))
    ).select(
        "bucket",
        least(block, other_block).alias("row"),
        greatest(block, other_block).alias("column"),
        (col("is_outsider") & (block <= other_block)).alias("probes"),
        "label",
        "shingles",
    )
