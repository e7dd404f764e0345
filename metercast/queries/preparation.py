"""Queries that prepare and publish training data."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit

from metercast.domains import CONSUMPTION, SOLAR, domain_named
from metercast.functions.times import DAY, day_bounds, timestamp_literal
from metercast.operators import features
from metercast.operators.storage_keys import latest_snapshots
from metercast.plans import preparation
from metercast.queries.scenario import HISTORY_CUTOFF, NOW, create_scratch_workspace
from metercast.schemas import METER_KEY
from metercast.session import run_concurrently
from metercast.sources.snapshots import PREPARED
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace


def prepare_first_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and validate the initial consumption training snapshot from raw readings, weather and calendar data."""
    return preparation.prepare_first_snapshot(
        Workspace(spark, output_dir), Tables(spark, data_dir), CONSUMPTION
    )


def prepare_solar_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the solar training snapshot, which uses radiation and cloud cover instead of precipitation."""
    return preparation.prepare_first_snapshot(
        Workspace(spark, output_dir), Tables(spark, data_dir), SOLAR
    )


def prepare_incremental_snapshot(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Upsert prediction store actuals into the consumption training snapshot and archive the previous snapshot."""
    tables = Tables(spark, data_dir)
    workspace = create_scratch_workspace(tables)
    workspace.snapshots(CONSUMPTION.name).adopt(tables.path("train_history"), PREPARED)
    return preparation.prepare_incremental_snapshot(workspace, tables, now.date())


def publish_snapshots(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Publish each domain's history before `cutoff`, then its full history, and list the snapshots by storage area."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark)
    meters_df = tables["meters"]
    timestamp_col = col("horodate")

    def publish_domain_snapshots(domain_name: str) -> DataFrame:
        catalog = workspace.snapshots(domain_name)
        history_df = features.filter_by_domain(
            tables["train_history"], meters_df, domain_named(domain_name)
        )
        catalog.publish(history_df.filter(timestamp_col < timestamp_literal(cutoff)))
        catalog.publish(history_df.filter(timestamp_col.isNotNull()))
        return catalog.inventory().select(lit(domain_name).alias("energy_domain"), "*")

    domain_names = [
        row.energy_domain
        for row in meters_df.select("energy_domain").distinct().collect()
    ] or [CONSUMPTION.name]
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(publish_domain_snapshots, name) for name in domain_names)
        ),
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot used by each meter's training runs, which the next preparation run starts from."""
    storage_keys_df = Tables(spark, data_dir)["model_versions"].select(
        "entity_id", explode_outer("data_keys").alias("key")
    )
    return latest_snapshots(storage_keys_df, METER_KEY)


def preparation_range(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each meter's time range for the next preparation run and the number of new actuals in that range."""
    tables = Tables(spark, data_dir)
    return features.preparation_range(
        tables["meters"], tables["train_history"], tables["prediction_store"], now
    )


def attach_actuals(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 4, 13),
    now: datetime = NOW,
) -> DataFrame:
    """Left join training rows to the prediction store's actuals between `start` and the end of yesterday."""
    tables = Tables(spark, data_dir)
    history_df = tables["train_history"].select(
        "row_id", "entity_id", "horodate", "valeur"
    )
    return features.attach_actuals(
        history_df, tables["prediction_store"], start, day_bounds(now.date() - DAY)[1]
    )
