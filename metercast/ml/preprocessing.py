"""Imputation, standardization and encoding, fitted on training data and applied without refitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    lit,
    sqrt,
    try_divide,
)

from metercast.functions.statistics import population_std, stable_mean
from metercast.functions.values import finite_or_null, alias_columns, quoted
from metercast.operators.columns import clean_columns, feature_types
from metercast.operators.frames import create_empty_df, aggregate_per_column
from metercast.operators.joins import join_lookup
from metercast.operators.ordering import with_row_numbers
from metercast.sources import filesystem
from metercast.sources.scratch import materialize_as_parquet

CATEGORY_SCHEMA = "column_name string, value string, place int, feature_name string"


@dataclass(frozen=True)
class Preprocessor:
    """Fitted scaling and encoding parameters. `scalers` holds each numeric column's mean and scale.

    `categories` maps each categorical value to its index (`place`) in code point order, with no cardinality limit.
    Each column's first category is dropped and encoded as all zeros.
    """

    scalers: dict[str, list[float | None]]
    categories: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> Preprocessor:
        """Fit on all columns of `train_df`, treating each as numeric or categorical based on its data type."""
        numeric_cols, categorical_cols = feature_types(train_df)
        categories_df = create_empty_df(train_df.sparkSession, CATEGORY_SCHEMA)
        for name in categorical_cols:
            categories_df = categories_df.union(_build_category_index(train_df, name))
        return cls(
            _fit_scalers(train_df, numeric_cols), materialize_as_parquet(categories_df)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        categories_df = spark.read.schema(CATEGORY_SCHEMA).parquet(f"{path}/categories")
        return cls(filesystem.read_json(spark, f"{path}/scalers.json"), categories_df)

    def save(self, spark: SparkSession, path: str) -> None:
        self.categories.write.parquet(f"{path}/categories")
        filesystem.create_json(spark, f"{path}/scalers.json", self.scalers)

    @property
    def feature_names(self) -> list[str]:
        return [*self.scalers, *self._indicators()]

    def standardized(self, col_name: str) -> Column:
        """Return the column's z-score. Missing values are imputed with the training mean, so they map to 0."""
        mean, scale = self.scalers[col_name]
        if mean is None:
            return lit(None).cast("double")
        return coalesce(
            (finite_or_null(quoted(col_name).cast("double")) - mean) / scale, lit(0.0)
        )

    def with_one_hot(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add a one-hot array using a lookup join. Nulls, unseen values and the first category encode as all zeros."""
        index_df = self.categories.filter(col("column_name") == input_col).selectExpr(
            "value AS _value", "place AS _place"
        )
        joined_df = join_lookup(
            df.withColumn("_value", quoted(input_col).cast("string")),
            index_df,
            ["_value"],
            "left",
        )
        zeros = array_repeat(lit(0), index_df.count())
        encoded = F.transform(
            zeros, lambda _, index: col("_place").eqNullSafe(index).cast("int")
        )
        return joined_df.select(*map(quoted, df.columns), encoded.alias(output_col))

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the `keep` columns followed by `feature_names`.

        This creates one column per category, so use `with_one_hot` for high-cardinality columns.
        """
        scaled_cols = {name: self.standardized(name) for name in self.scalers}
        return df.select(
            *keep, *alias_columns(scaled_cols), *alias_columns(self._indicators())
        )

    def transform_raw(
        self, df: DataFrame, drop_cols: Sequence[str] = (), keep: Sequence[str] = ()
    ) -> DataFrame:
        """Apply the same column cleaning and date part extraction as in training, then transform the data."""
        return self.transform(clean_columns(df, drop_cols, with_date_parts=True), keep)

    def _indicators(self) -> dict[str, Column]:
        category_rows = sorted(
            self.categories.select(
                "column_name", "place", "value", "feature_name"
            ).collect()
        )
        return {
            name: quoted(column).cast("string").eqNullSafe(value).cast("int")
            for column, _, value, name in category_rows
        }


def with_label_codes(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Label-encode a string column with zero-based indices in code point order, with no cardinality limit."""
    labels_df = df.select(input_col).filter(col(input_col).isNotNull()).distinct()
    codes_df = with_row_numbers(labels_df, [input_col], output_col).withColumn(
        output_col, (col(output_col) - 1).cast("int")
    )
    return join_lookup(df, codes_df, [input_col], "left")


def _fit_scalers(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float | None]]:
    def build_scaler_aggs(value: Column) -> dict[str, Column]:
        value = finite_or_null(value.cast("double"))
        # Mean-imputed values add to the count but not to the squared deviations.
        scale = population_std(value) * sqrt(try_divide(count(value), count("*")))
        return {"mean": stable_mean(value), "scale": scale}

    stats_rows = (
        aggregate_per_column(train_df, [], columns, build_scaler_aggs).collect()
        if columns
        else []
    )
    return {row.column_name: [row.mean, row.scale or 1.0] for row in stats_rows}


def _build_category_index(train_df: DataFrame, col_name: str) -> DataFrame:
    values_df = (
        train_df.select(quoted(col_name).cast("string").alias("value"))
        .dropna()
        .distinct()
    )
    non_reference_df = with_row_numbers(values_df, ["value"], "number").filter(
        col("number") > 1
    )
    index = (col("number") - 2).cast("int")
    feature_name = concat(lit(f"{col_name}_"), "value")
    return non_reference_df.select(lit(col_name), "value", index, feature_name)
