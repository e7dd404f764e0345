"""Jobs that validate and serve scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from metercast.ml.registered import predictor_of
from metercast.operators.requests import build_responses, validate_items
from metercast.operators.scoring import models_by_alias
from metercast.sources.versioned_table import TableVersion, VersionedTable
from metercast.sources.workspace import Workspace

REQUEST_LOG_SCHEMA = """
    request_id bigint, entity_id string, received_at timestamp_ntz, item_no int, status string,
    horodate timestamp_ntz, jour_de_la_semaine string, temperature_2m_mean double, relative_humidity_mean double,
    precipitation_sum double, is_vacances double, jour_ferie double, prediction double, model_version string"""


def request_log(workspace: Workspace) -> VersionedTable:
    """Return the log table: time, features and output per prediction (status 'ok'), and one row per rejected request."""
    return workspace.table("request_log", REQUEST_LOG_SCHEMA, "received_at")


def deduplicate_requests(requests: DataFrame, log_version: TableVersion) -> DataFrame:
    """Drop duplicate requests and those already in `log_version`.

    Retries are exact copies, so only the date partitions of the incoming requests are scanned.
    """
    if log_version.number:
        requests = requests.join(
            log_version.read(log_version.table.days_of(requests)).select("request_id"),
            "request_id",
            "anti",
        )
    return requests.distinct()


def score_requests(workspace: Workspace, requests: DataFrame) -> TableVersion:
    """Score requests that are not yet logged using the production models, and return the updated log."""
    log_version = request_log(workspace).version()
    registry = workspace.registry.version()
    models = models_by_alias(registry.read())
    row_counts = requests.groupBy("entity_id").agg(count("*").alias("n_rows"))
    responses = build_responses(
        deduplicate_requests(requests, log_version),
        models,
        predictor_of(registry),
        row_counts,
    )
    return log_version.append(responses).compacted()


def screen_requests(workspace: Workspace, requests: DataFrame) -> DataFrame:
    """Validate request items, write the results partitioned by outcome (accepted or rejected), and return them all."""
    outcome = when(col("verdict") == "ok", "accepted").otherwise("rejected")
    items = validate_items(requests.distinct()).withColumn("outcome", outcome)
    output_dir = workspace.new_folder("reports", "request_items")
    items.write.partitionBy("outcome").parquet(output_dir)
    return workspace.spark.read.schema(items.schema).parquet(output_dir)
