"""The model registry: one row per training run, holding the model, its metrics and its alias."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    md5,
    struct,
    when,
)

from metercast.functions.times import timestamp_literal
from metercast.operators.joins import join_lookup
from metercast.operators.scoring import MODEL_COLUMNS, PROD
from metercast.schemas import METER_KEY, TABLE_SCHEMAS
from metercast.sources.versioned_table import TableVersion, VersionedTable

REGISTRY_SCHEMA = f"""{TABLE_SCHEMAS["model_versions"]},
    weekend_levels array<double>, model_path string, run_params map<string, string>"""
# A registry patch may hold a row for every meter, so compact sooner than for streaming patches.
MAX_PATCHES = 20


def build_metric_entries(metrics: Mapping[str, Column]) -> Column:
    """Build a `run_metrics` array from named metrics, casting booleans to 0 or 1."""
    entries = (
        struct(
            lit(name).alias("metric_name"), value.cast("double").alias("metric_value")
        )
        for name, value in metrics.items()
    )
    return array(*entries)


def build_registry_rows(
    models_df: DataFrame,
    now: datetime,
    params: Mapping[str, object],
    data_key: Column | str,
) -> DataFrame:
    """Build registry rows from trained models with `new_version`, `run_metrics` and `promoted` columns."""
    return models_df.select(
        md5(concat_ws("/", "entity_id", "new_version", lit(now.isoformat()))).alias(
            "run_id"
        ),
        "entity_id",
        col("new_version").alias("version_no"),
        timestamp_literal(now).alias("trained_at"),
        when(col("promoted"), PROD).alias("stage_alias"),
        *(
            name
            for name in ("run_metrics", "weights", *MODEL_COLUMNS)
            if name in models_df.columns
        ),
        array(lit(data_key)).alias("data_keys"),
        create_map(
            *(lit(part).cast("string") for pair in params.items() for part in pair)
        ).alias("run_params"),
    )


class ModelRegistry(VersionedTable):
    """Model table that commits new versions and their alias changes atomically, writing only the affected rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, REGISTRY_SCHEMA, key=[*METER_KEY, "version_no"])

    def register(
        self, version: TableVersion, models_df: DataFrame, **notes
    ) -> TableVersion:
        """Register models numbered against `version`. Those marked prod take over the alias from earlier versions."""
        demoted = _reassign_alias(
            version.read(), models_df.filter(col("stage_alias") == PROD), PROD
        )
        return version.patch(
            demoted.unionByName(models_df, allowMissingColumns=True), **notes
        ).compacted(MAX_PATCHES)

    def set_alias(self, targets_df: DataFrame, alias: str = PROD) -> TableVersion:
        """Assign the alias to one `version_no` per `entity_id` and remove it from that meter's other versions."""
        version = self.version()
        return version.patch(
            _reassign_alias(version.read(), targets_df, alias)
        ).compacted(MAX_PATCHES)

    def log_metrics(
        self, results_df: DataFrame, metrics: Mapping[str, Column], **notes
    ) -> TableVersion:
        """Append metrics to the matching runs, computed from one `results_df` row per meter and `model_version`."""
        version = self.version()
        version_no = col("model_version").cast("bigint").alias("version_no")
        entries_df = results_df.select(
            "entity_id", version_no, build_metric_entries(metrics).alias("entries")
        )
        all_metrics = coalesce(concat("run_metrics", "entries"), "entries")
        updated_df = (
            version.read()
            .join(entries_df, self.key)
            .withColumn("run_metrics", all_metrics)
            .drop("entries")
        )
        return version.patch(updated_df, **notes).compacted(MAX_PATCHES)

    def aliases(self) -> DataFrame:
        """Return the model version that each meter's aliases resolve to."""
        aliased_df = self.read().filter(col("stage_alias").isNotNull())
        return aliased_df.groupBy("entity_id", "stage_alias").agg(
            F.max("version_no").alias("version_no")
        )


def _reassign_alias(
    versions_df: DataFrame, targets_df: DataFrame, alias: str
) -> DataFrame:
    """Return the model versions that gain or lose the alias, with `stage_alias` updated."""
    target_version = col("holder")
    current_alias = col("stage_alias")
    new_alias = when(col("version_no") == target_version, alias).when(
        current_alias != alias, current_alias
    )
    lookup_df = targets_df.select("entity_id", col("version_no").alias("holder"))
    changed_df = join_lookup(versions_df, lookup_df, METER_KEY).filter(
        ~new_alias.eqNullSafe(current_alias)
    )
    return changed_df.withColumn("stage_alias", new_alias).select(*versions_df.columns)
