"""Streams of scoring requests. Each request is counted once, regardless of duplicates or late arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, to_date
from pyspark.sql.streaming import StreamingQuery

from metercast.functions.statistics import (
    PSI_BINS,
    array_total,
    bin_proportions,
    population_stability_index,
)
from metercast.operators.joins import join_summary
from metercast.operators.requests import valid_items
from metercast.operators.stability import PSI_THRESHOLD, bin_ranges, histograms
from metercast.plans.serving import score_requests, deduplicate_requests
from metercast.schemas import WEATHER_FEATURES
from metercast.sources.scratch import checkpoint_rows, materialize_as_parquet
from metercast.sources.versioned_table import VersionedTable
from metercast.sources.workspace import Workspace
from metercast.streaming.batches import start_stream

REQUEST_DRIFT_SCHEMA = """
    received_date date, feature string, counts array<bigint>, n_values bigint, psi double, drift_detected boolean"""


def request_drift_table(workspace: Workspace) -> VersionedTable:
    return workspace.table("request_drift", REQUEST_DRIFT_SCHEMA, "received_date")


def stream_scores(
    workspace: Workspace, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Score each new request with the models current at processing time and append the response to the request log."""
    return start_stream(
        workspace,
        "scores",
        requests,
        lambda batch, _: score_requests(workspace, batch),
        every,
    )


def stream_request_drift(
    workspace: Workspace,
    requests: DataFrame,
    training: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the daily PSI of request weather features against the training data, whose range defines the bins."""
    ranges_df = checkpoint_rows(bin_ranges(training, [], WEATHER_FEATURES))
    # One row per feature.
    reference = checkpoint_rows(
        histograms(join_summary(training, ranges_df, []), [], WEATHER_FEATURES)
    )
    drift_table = request_drift_table(workspace)
    processed_table = workspace.table(
        "counted_requests",
        "request_id bigint, received_at timestamp_ntz",
        "received_at",
    )

    def process_batch(batch: DataFrame, batch_key: str) -> None:
        processed_version = processed_table.version()
        drift_version = drift_table.version()
        new_requests_df = materialize_as_parquet(
            deduplicate_requests(batch, processed_version)
        )
        # Commit counts before request IDs: a retry after a failure in between finds the same requests and skips this step.
        if not drift_version.includes("batch", batch_key):
            days = processed_table.days_of(new_requests_df)
            items_df = valid_items(new_requests_df).withColumn(
                "received_date", to_date("received_at")
            )
            new_histograms_df = histograms(
                join_summary(items_df, ranges_df, []),
                ["received_date"],
                WEATHER_FEATURES,
            )
            combined_df = new_histograms_df.unionByName(
                drift_version.read(days).select(*new_histograms_df.columns)
            )
            drift_version.replace_days(
                _compute_daily_psi(combined_df, reference), days, batch=batch_key
            )
        processed_version.append(
            new_requests_df.select("request_id", "received_at")
        ).compacted()

    return start_stream(workspace, "request_drift", requests, process_batch, every)


def _compute_daily_psi(histograms_df: DataFrame, reference: DataFrame) -> DataFrame:
    bin_totals = array(*(F.sum(col("counts")[index]) for index in range(PSI_BINS)))
    return (
        histograms_df.groupBy("received_date", "feature")
        .agg(bin_totals.alias("counts"))
        .join(broadcast(reference.withColumnRenamed("counts", "reference")), "feature")
        .withColumn("n_values", array_total(col("counts")))
        .withColumn(
            "psi",
            population_stability_index(
                bin_proportions(col("reference")), bin_proportions(col("counts"))
            ),
        )
        .withColumn("drift_detected", col("psi") > PSI_THRESHOLD)
        .drop("reference")
    )
