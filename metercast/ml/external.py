"""Batch inference with a model trained outside Spark."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

from metercast.functions.values import finite_or_null, quoted
from metercast.operators.columns import available_columns, feature_types
from metercast.sources import filesystem


class ExternalModel(Protocol):
    def predict(self, features: pd.DataFrame) -> ArrayLike:
        """Return one prediction per row. Missing feature values are passed as NaN."""


def select_feature_columns(
    rows: DataFrame, expected_features: Sequence[str]
) -> list[str]:
    """Return the numeric columns in `expected_features`, in order, or all numeric columns if no expected one is present."""
    numeric_columns, _ = feature_types(rows)
    return [
        name
        for name in available_columns(expected_features, rows) or rows.columns
        if name in numeric_columns
    ]


def score_with_artifact(
    rows: DataFrame,
    artifact_path: str,
    expected_features: Sequence[str],
    load_model: Callable[[bytes], ExternalModel] = pickle.loads,
    max_bytes: int = 500 * 1024**2,
) -> DataFrame:
    """Add a `prediction` column using a saved model. Unpickling can run arbitrary code, so use only trusted artifacts.

    The artifact is broadcast after a size check and loaded once per task. Only the feature
    columns are sent to the Python workers, in Arrow batches.
    """
    spark = rows.sparkSession
    size = filesystem.size_in_bytes(spark, artifact_path)
    if size > max_bytes:
        raise ValueError(
            f"The artifact has {size} bytes; at most {max_bytes} are sent to executors"
        )
    artifact = spark.sparkContext.broadcast(filesystem.read_bytes(spark, artifact_path))

    @pandas_udf("double")
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = load_model(artifact.value)
        for batch in batches:
            yield pd.Series(
                np.asarray(
                    model.predict(batch.astype("float64")), dtype="float64"
                ).ravel()
            )

    features = struct(
        *(
            finite_or_null(quoted(name)).alias(name)
            for name in select_feature_columns(rows, expected_features)
        )
    )
    return rows.withColumn("prediction", predict(features))
