"""A classifier for meters whose load takes a few discrete levels, such as street lighting.

Levels are not comparable across meters, so a shared random forest predicts a level's rank within its
meter. Per-meter features include the rank and relative frequency of the most common level at each hour.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    least,
    lit,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    try_element_at,
)

from metercast.ml.fleet_models import N_TREES, prepare_training_examples, fit_pipeline
from metercast.ml.meter_models import hour_cell
from metercast.ml.split import SEED
from metercast.operators.frames import drop_incomplete_rows
from metercast.operators.joins import join_lookup
from metercast.operators.quality import target_cardinality
from metercast.schemas import BASE_FEATURES, METER_KEY
from metercast.sources import filesystem
from metercast.sources.scratch import materialize_as_parquet

LEVEL_FEATURES = ("usual_rank", "usual_share", "n_levels", "hour_cell", *BASE_FEATURES)


def filter_low_cardinality_meters(rows: DataFrame) -> DataFrame:
    """Return the complete rows of meters whose target cardinality is low enough for classification."""
    meters = (
        target_cardinality(rows)
        .filter(col("problem_type") == "classification")
        .select("entity_id")
    )
    return join_lookup(drop_incomplete_rows(rows), meters, METER_KEY, "semi")


@dataclass(frozen=True)
class LevelClassifier:
    """A fitted random forest. `meters` holds each meter's class labels (`levels`, ascending) and hourly modes (`habits`)."""

    meters: DataFrame
    pipeline: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame, max_depth: int = 6) -> LevelClassifier:
        meters = materialize_as_parquet(_compute_levels_and_hourly_modes(train_df))
        rank = array_position("levels", col("valeur")) - 1
        examples = prepare_training_examples(
            _with_features(train_df, meters), LEVEL_FEATURES, rank, train_df.count()
        )
        # MLlib requires at least two classes, even when every meter is constant.
        n_classes = max(meters.agg(F.max(array_size("levels"))).first()[0], 2)
        labelled = examples.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        )
        forest = RandomForestClassifier(
            numTrees=N_TREES, maxDepth=max_depth, featureSubsetStrategy="0.7", seed=SEED
        )
        return cls(meters, fit_pipeline(labelled, LEVEL_FEATURES, forest))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LevelClassifier:
        return cls(
            spark.read.parquet(f"{folder}/meters"),
            PipelineModel.load(f"{folder}/pipeline"),
        )

    def save(self, folder: str) -> None:
        self.meters.write.parquet(f"{folder}/meters")
        self.pipeline.save(f"{folder}/pipeline")
        filesystem.create_json(
            self.meters.sparkSession,
            f"{folder}/model.json",
            {"features": LEVEL_FEATURES},
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `predicted_level`, which is one of the meter's known levels, or null for an unseen meter."""
        scored = self.pipeline.transform(_with_features(rows, self.meters))
        level = get("levels", least(col("prediction").cast("int"), col("n_levels") - 1))
        return scored.select(*rows.columns, level.alias("predicted_level"))


def _compute_levels_and_hourly_modes(train_df: DataFrame) -> DataFrame:
    """Collect each meter's distinct levels and hourly modes. Both stay small: under 20 levels and at most 48 hour cells."""
    counts = train_df.groupBy("entity_id", hour_cell().alias("cell"), "valeur").count()
    hourly_modes = counts.groupBy("entity_id", "cell").agg(
        collect_list("valeur").alias("levels"),
        max_by("valeur", struct("count", "valeur")).alias("usual_level"),
        (F.max("count") / F.sum("count")).alias("usual_share"),
    )
    return hourly_modes.groupBy("entity_id").agg(
        sort_array(array_distinct(flatten(collect_list("levels")))).alias("levels"),
        map_from_entries(
            collect_list(struct("cell", struct("usual_level", "usual_share")))
        ).alias("habits"),
    )


def _with_features(rows: DataFrame, meters: DataFrame) -> DataFrame:
    hourly_mode = try_element_at("habits", hour_cell())
    return join_lookup(rows, meters, METER_KEY, "left").withColumns(
        {
            "usual_rank": coalesce(
                array_position("levels", hourly_mode["usual_level"]), lit(0)
            )
            - 1,
            "usual_share": coalesce(hourly_mode["usual_share"], lit(0.0)),
            "n_levels": coalesce(array_size("levels"), lit(0)),
            "hour_cell": hour_cell(),
        }
    )
