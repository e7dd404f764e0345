"""MLlib models shared across all meters.

Meter readings differ by orders of magnitude, so the target is normalized by each meter's scale.
Models are fitted on all training rows without pre-binning; the trees compute their own bins.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    hour,
    lit,
    map_from_entries,
    minute,
    sqrt,
    struct,
    try_element_at,
    weekday,
    when,
    xxhash64,
)

from metercast.domains import Domain
from metercast.functions.times import hour_and_day
from metercast.functions.values import finite_or_null
from metercast.ml.block_scoring import MOST_SCORED_LEVELS, Ensemble, score_in_blocks
from metercast.ml.block_trees import grow_ensemble
from metercast.ml.least_squares import (
    cell_means,
    compute_sufficient_stats,
    solve_slopes,
)
from metercast.ml.meter_models import LIGHT_RIDGE, hour_cell
from metercast.ml.split import SEED, get_row_key_columns
from metercast.operators.frames import with_columns_no_pushdown
from metercast.operators.joins import join_balanced, join_lookup
from metercast.operators.quality import ValidationError
from metercast.schemas import BASE_FEATURES, METER_KEY
from metercast.session import get_shuffle_partitions
from metercast.sources import filesystem
from metercast.sources.scratch import checkpoint_rows, materialize_as_parquet

logger = logging.getLogger(__name__)

N_TREES = 100
# Each task sends a histogram per tree node, so partitions must be large enough to amortize that cost yet fit in memory.
FEWEST_EXAMPLES_PER_TASK = 20_000
MOST_EXAMPLES_PER_TASK = 1_000_000
# Below this threshold, training time is dominated by per-pass overhead, which is lower inside the JVM.
FEWEST_EXAMPLES_FOR_BLOCKS = 100_000
METER_FEATURES = ("usual_ratio", "weathered_ratio")
CLOCK_FEATURES = ("hour_of_day", "day_of_week")
IMPORTANCE_FEATURES = (*BASE_FEATURES, "heure", "jour", "weekday")


def random_forest(max_depth: int = 6, n_trees: int = N_TREES) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=64,
        featureSubsetStrategy="0.7",
        maxMemoryInMB=64,
        seed=SEED,
    )


def prepare_training_examples(
    rows: DataFrame, features: Sequence[str], label: Column, n_rows: int
) -> DataFrame:
    """Build one example per row, partitioned and sorted deterministically so that bootstrap samples are reproducible."""
    if not n_rows:
        raise ValidationError("There are no rows to learn from")
    min_partitions = min(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(n_rows / FEWEST_EXAMPLES_PER_TASK),
    )
    examples = rows.select(
        *features,
        label.cast("double").alias("label"),
        xxhash64(*get_row_key_columns(rows)).alias("lot"),
    )
    repartitioned = examples.repartition(
        max(min_partitions, math.ceil(n_rows / MOST_EXAMPLES_PER_TASK)), "lot"
    )
    return checkpoint_rows(
        repartitioned.sortWithinPartitions("lot", "label").drop("lot")
    )


def fit_pipeline(
    examples: DataFrame, features: Sequence[str], estimator: Estimator
) -> PipelineModel:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            estimator,
        ]
    ).fit(examples)


def fit_regressor(
    examples: DataFrame, features: Sequence[str], estimator: Estimator, n_rows: int
) -> PipelineModel:
    """Fit a pipeline like `fit_pipeline`, but train tree ensembles in blocks when `n_rows` is large."""
    if n_rows < FEWEST_EXAMPLES_FOR_BLOCKS or not isinstance(
        estimator, RandomForestRegressor | GBTRegressor
    ):
        return fit_pipeline(examples, features, estimator)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return PipelineModel(
        [assembler, grow_ensemble(examples, features, estimator, n_rows)]
    )


@dataclass(frozen=True)
class MeterStatistics:
    """Per-meter and per-feature training statistics used to preprocess the inputs of a shared model.

    `table` holds each meter's `n_rows`, `scale`, mean value per hour cell and regression slope on the weather
    column `leading_input`. `means` are used to impute missing inputs.
    """

    table: DataFrame
    leading_input: str
    means: dict[str, float]
    typical_scale: float
    n_rows: int

    @classmethod
    def fit(cls, train_df: DataFrame, domain: Domain) -> MeterStatistics:
        input_cols = domain.numeric_features
        weather_col = domain.leading_weather
        n_rows, *means = train_df.agg(
            count("*"),
            *(finite_or_null(avg(finite_or_null(col(name)))) for name in input_cols),
        ).first()
        means = {
            name: mean or 0.0 for name, mean in zip(input_cols, means, strict=True)
        }
        imputed = train_df.withColumns(
            {
                weather_col: _impute_with_mean(train_df, weather_col, means),
                "cell": hour_cell(),
            }
        )
        target_rms = finite_or_null(sqrt(F.sum("product_1_1") / F.sum("n")))
        aggregates = {
            "n_rows": F.sum("n"),
            "scale": when(target_rms > 0, target_rms).otherwise(1.0),
            "hours": map_from_entries(collect_list(struct("cell", cell_means(1)))),
        }
        stats = compute_sufficient_stats(imputed, [*METER_KEY, "cell"], [weather_col])
        table = materialize_as_parquet(
            solve_slopes(
                stats, METER_KEY, 1, LIGHT_RIDGE, **aggregates
            ).withColumnRenamed("slopes", "responses")
        )
        return cls(
            table, weather_col, means, table.agg(avg("scale")).first()[0] or 1.0, n_rows
        )

    @property
    def features(self) -> tuple[str, ...]:
        return (
            *METER_FEATURES,
            *(f"{name}_input" for name in self.means),
            *CLOCK_FEATURES,
        )

    def with_features(
        self, rows: DataFrame, sizes: DataFrame | None = None
    ) -> DataFrame:
        """Add `scale` and the `features`. Unseen meters get the mean scale, and unseen meters or hours get ratios of 1.

        See `join_lookup` for `sizes`; pass `table` when the rows are distributed across meters as in training.
        """
        timestamp = col("horodate")
        hour_means = try_element_at("hours", hour_cell())
        weather_deviation = (
            _impute_with_mean(rows, self.leading_input, self.means)
            - hour_means["features"][0]
        )
        weather_adjusted = (
            hour_means["target"] + col("responses")[0] * weather_deviation
        )
        features = {
            "usual_ratio": coalesce(
                finite_or_null(hour_means["target"] / col("scale")), lit(1.0)
            ),
            "weathered_ratio": coalesce(
                finite_or_null(weather_adjusted / col("scale")), lit(1.0)
            ),
            **{
                f"{name}_input": _impute_with_mean(rows, name, self.means)
                for name in self.means
            },
            "hour_of_day": coalesce(hour(timestamp) + minute(timestamp) / 60, lit(0.0)),
            "day_of_week": coalesce(weekday(timestamp), lit(0)),
            "scale": coalesce("scale", lit(self.typical_scale)),
        }
        return join_balanced(
            rows, self.table.drop("n_rows"), METER_KEY, "left", sizes=sizes
        ).withColumns(features)

    def examples(self, train_df: DataFrame) -> DataFrame:
        features_df = self.with_features(train_df, sizes=self.table)
        return prepare_training_examples(
            features_df, self.features, col("valeur") / col("scale"), self.n_rows
        )


@dataclass(frozen=True)
class FleetModel:
    """A shared regressor and the meter statistics used to build its features."""

    statistics: MeterStatistics
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, domain: Domain, estimator: Estimator
    ) -> FleetModel:
        statistics = MeterStatistics.fit(train_df, domain)
        examples = statistics.examples(train_df)
        return cls(
            statistics,
            fit_regressor(examples, statistics.features, estimator, statistics.n_rows),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FleetModel:
        preprocessing = filesystem.read_json(spark, f"{folder}/model.json")[
            "preprocessing"
        ]
        statistics = MeterStatistics(
            spark.read.parquet(f"{folder}/meters"), **preprocessing
        )
        return cls(statistics, PipelineModel.load(f"{folder}/pipeline"))

    def save(self, folder: str) -> None:
        """Save the model to a new folder. `model.json` is written last and acts as the commit marker."""
        preprocessing = dict(vars(self.statistics))
        table = preprocessing.pop("table")
        table.write.parquet(f"{folder}/meters")
        self.pipeline.save(f"{folder}/pipeline")
        metadata = {
            "features": self.statistics.features,
            "preprocessing": preprocessing,
        }
        filesystem.create_json(table.sparkSession, f"{folder}/model.json", metadata)

    def predict(self, rows: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
        return self.predict_featured(self.statistics.with_features(rows, sizes)).select(
            *rows.columns, "prediction"
        )

    def predict_featured(self, rows: DataFrame) -> DataFrame:
        """Add `prediction` to featurized rows. Block-trained tree ensembles are also scored in blocks if their depth allows."""
        (assembler, regressor), is_large = (
            self.pipeline.stages,
            self.statistics.n_rows >= FEWEST_EXAMPLES_FOR_BLOCKS,
        )
        if (
            is_large
            and isinstance(regressor, Ensemble)
            and regressor.getMaxDepth() <= MOST_SCORED_LEVELS
        ):
            scored = score_in_blocks(rows, assembler.getInputCols(), regressor)
        else:
            scored = self.pipeline.transform(rows)
        return with_columns_no_pushdown(
            scored, prediction=col("prediction") * col("scale")
        )


def rank_features(rows: DataFrame, max_depth: int = 6) -> DataFrame:
    """Rank raw features by random forest importance (variance reduction) for `valeur` divided by its meter's mean."""
    meters = rows.groupBy("entity_id").agg(
        avg("valeur").alias("scale"), count("*").alias("n_rows")
    )
    scales = materialize_as_parquet(meters.filter(col("scale") > 0))
    time_features = {**hour_and_day(col("horodate")), "weekday": weekday("horodate")}
    joined = join_lookup(rows, scales, METER_KEY, sizes=scales)
    n_rows = scales.agg(F.sum("n_rows")).first()[0]
    examples = prepare_training_examples(
        joined.withColumns(time_features),
        IMPORTANCE_FEATURES,
        col("valeur") / col("scale"),
        n_rows,
    )
    forest = fit_regressor(
        examples, IMPORTANCE_FEATURES, random_forest(max_depth), n_rows
    ).stages[-1]
    scores = forest.featureImportances.toArray().tolist()
    if not any(scores):
        logger.warning("No tree found a split, so all inputs get the same importance")
        scores = [1 / len(scores)] * len(scores)
    ranked = sorted(
        zip(IMPORTANCE_FEATURES, scores, strict=True),
        key=lambda entry: (-entry[1], entry[0]),
    )
    features, importances = zip(*ranked, strict=True)
    ranks = pa.array(range(1, len(ranked) + 1), pa.int32())
    table = pa.table(
        {"feature": features, "importance": importances, "importance_rank": ranks}
    )
    return rows.sparkSession.createDataFrame(table)


def _impute_with_mean(rows: DataFrame, name: str, means: dict[str, float]) -> Column:
    mean = lit(means[name])
    return (
        coalesce(finite_or_null(col(name).try_cast("double")), mean)
        if name in rows.columns
        else mean
    )
