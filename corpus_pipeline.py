"""Pipeline that turns raw documents into packed training sequences. Part of the `metercast.llm` subpackage.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Results are checkpointed
as Parquet in the shared checkpoint directory, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from metercast.llm.exact_dedup import drop_exact_duplicates
from metercast.llm.expressions import word_count
from metercast.llm.near_dedup import SimilaritySettings, drop_near_duplicates
from metercast.llm.quality import drop_low_quality
from metercast.llm.queries import (
    length_preference,
    read_table,
    plan_training_mix,
    build_training_pieces,
    build_sampling_units,
)
from metercast.sources.scratch import materialize_as_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or match none of the corpus languages."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice produces two rows."""
    return plan_training_mix(build_sampling_units(docs)).sample(
        docs, length_preference(word_count("text"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the pieces with their positions and IDs."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, deduplicate, mix and pack the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
