"""Predefined queries over the `documents`, `labels` and `pages` text tables. Each takes `(spark, data_dir)`."""

import logging
import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    log2,
    sha2,
    size,
    transform,
)

from metercast.llm.archive_reader import describe_captures, read_records
from metercast.llm.archive_writer import (
    PAGE_ID_FIELD,
    REFERRED_PAGE_ID_FIELD,
    write_packages,
)
from metercast.llm.chat import INSTRUCTION_TEMPLATE, format_conversations, parse_turns
from metercast.llm.class_ngrams import fit_class_model
from metercast.llm.exact_dedup import StreamingDeduplicator
from metercast.llm.expressions import assign_fold, word_count
from metercast.llm.mixing import MixPlan, cyclic_weights, plan_mix
from metercast.llm.near_dedup import SimilaritySettings, cluster_near_duplicates
from metercast.llm.packing import SequenceLimits, pack_examples, explode_segments
from metercast.llm.pseudonyms import pseudonymise
from metercast.llm.quality import evaluate_quality
from metercast.llm.toxicity import fit_tagger, join_labels, infer_spans_from_labels
from metercast.operators.frames import with_columns_no_pushdown
from metercast.sources.scratch import create_scratch_folder, materialize_as_parquet

log = logging.getLogger(__name__)

PSEUDONYM_KEY_SETTING = "spark.metercast.pseudonyms.secret"
EXAMPLE_KEY = "an example key that anyone can read"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based bigram model trained on an 80% split, to detect unnatural text."""
    documents = read_table(spark, data_dir, "documents")
    held_out = assign_fold(col("doc_id")).eqNullSafe(1)
    scores = fit_class_model(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace and select one to keep per group."""
    deduplicator = StreamingDeduplicator(
        spark,
        f"{data_dir}/documents.parquet",
        create_scratch_folder(spark, "exact-copies"),
    )
    return deduplicator.catch_up().decisions().drop("locator")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    documents = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(
        documents, SimilaritySettings(shingle_words=3, threshold=0.85)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in ZIP packages, read them back and return the record metadata for each page."""
    pages = read_table(spark, data_dir, "pages")
    headers = col("headers")
    records = read_records(
        write_packages(
            pages, create_scratch_folder(spark, "packages"), datetime.now(UTC)
        )
    )
    page_id, referred_page_id = (
        headers[name.lower()].cast("long")
        for name in (PAGE_ID_FIELD, REFERRED_PAGE_ID_FIELD)
    )
    return describe_captures(
        records.withColumns({"page_id": page_id, "referred": referred_page_id}).drop(
            "headers"
        )
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("referred").alias("refers_to"),
        "error",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, are repetitive or match no language in the corpus."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity and tag toxic spans, training on 80% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = assign_fold(col("doc_id")).eqNullSafe(0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    tagged = fit_tagger(infer_spans_from_labels(join_labels(documents, labels))).tag(
        documents
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return tagged.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "toxic_words", "spans"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise personal numbers, dates and email addresses using the key in `spark.metercast.pseudonyms.secret`."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        log.warning(
            "%s is not set; under the example key, anyone can turn the pseudonyms back",
            PSEUDONYM_KEY_SETTING,
        )
    return pseudonymise(
        read_table(spark, data_dir, "documents"), EXAMPLE_KEY if key is None else key
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed 2048-token training sequences."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    units = build_sampling_units(read_table(spark, data_dir, "documents"))
    return plan_training_mix(units).decisions(units)


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash both the turns and the text that contributes to the loss."""
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = with_columns_no_pushdown(
        format_conversations(turns),
        turns=parse_turns(col("text")),
        loss_text=INSTRUCTION_TEMPLATE.unescaped(concat_ws("", loss_texts)),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
        "state",
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed segments with token IDs. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return explode_segments(
        pack_examples(documents, tokenizer_file, SequenceLimits(tokens=2048), end_id=1)
    )


def build_sampling_units(documents: DataFrame) -> DataFrame:
    """Build one sampling unit per document for the training mix, with its size in words."""
    units = materialize_as_parquet(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    return units.withColumn("preference", length_preference(col("size")))


def length_preference(n_words: Column) -> Column:
    """Score documents by log2 length, so full articles are sampled more often than fragments within a source."""
    return floor(log2(n_words + 2))


def plan_training_mix(units: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with source weights 3, 1, 2, 3, ... and at most two copies per document."""
    return plan_mix(units, cyclic_weights(units, (3, 1, 2)), volume=1.5, max_copies=2)
