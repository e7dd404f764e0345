"""Parse, validate and score requests whose body is a JSON array of items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    forall,
    inline,
    lit,
    posexplode_outer,
    regexp_replace,
    struct,
    transform,
    when,
)

from metercast.functions.documents import parse_json
from metercast.functions.times import parse_time
from metercast.functions.values import all_of, is_true, outside, parse_number
from metercast.operators.frames import with_columns_no_pushdown
from metercast.operators.joins import join_lookup
from metercast.operators.scoring import Predictor, with_prediction
from metercast.schemas import (
    BASE_FEATURES,
    HUMIDITY_RANGE,
    METER_KEY,
    TEMPERATURE_RANGE,
)

REQUEST_COLUMNS = ("request_id", "entity_id", "received_at")
ITEM_COLUMNS = ("horodate", "jour_de_la_semaine", *BASE_FEATURES)
# Fields are read as strings because numbers may also arrive quoted.
ITEM_TYPE = f"struct<{', '.join(f'{name}: string' for name in ('Horodate', *ITEM_COLUMNS[1:]))}>"
# These default to 0 when absent or null.
OPTIONAL_FEATURES = ("precipitation_sum", "is_vacances", "jour_ferie")
# Matches the opening quote of a JSON string whose content would be parsed as an object.
QUOTED_OBJECT = r'"(?=(?:\s|\\[nrt])*+(?:\{|\\u007[bB]))'


def decode_requests(requests: DataFrame) -> DataFrame:
    """Parse each request body into typed `items`, or null if it is not a JSON array. Unparseable fields are null."""
    body = col("body_json")
    # Only arrays containing non-object elements need the slower item-by-item fallback.
    item_strings = parse_json(
        regexp_replace(body, QUOTED_OBJECT, '"_'), "array<string>"
    )
    raw_items = coalesce(
        parse_json(body, f"array<{ITEM_TYPE}>"),
        transform(item_strings, lambda item: parse_json(item, ITEM_TYPE)),
    )
    return with_columns_no_pushdown(
        requests, items=transform(raw_items, _parse_item)
    ).select(*REQUEST_COLUMNS, "items")


def validate_items(requests: DataFrame) -> DataFrame:
    """Return each item with its first validation error, or 'ok'. A non-array body yields one row with `item_no` 0."""
    decoded = decode_requests(requests).filter(~array_size("items").eqNullSafe(0))
    item = col("item")
    is_out_of_range = outside(item["temperature_2m_mean"], TEMPERATURE_RANGE) | outside(
        item["relative_humidity_mean"], HUMIDITY_RANGE
    )
    status = (
        when(col("item_no") == 0, "bad_body")
        .when(item["horodate"].isNull(), "bad_time")
        .when(~_is_valid(item), "bad_field")
        .when(is_out_of_range, "out_of_range")
        .otherwise("ok")
    )
    return _explode_items(decoded).select(
        *REQUEST_COLUMNS, "item_no", "item.*", status.alias("verdict")
    )


def valid_items(requests: DataFrame) -> DataFrame:
    """Return the items that conform to the schema, even if other items in the same request do not."""
    return decode_requests(requests).select(
        *REQUEST_COLUMNS, inline(F.filter("items", _is_valid))
    )


def build_responses(
    requests: DataFrame,
    models: DataFrame,
    predict: Predictor = with_prediction,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one scored row per item of an 'ok' request, and one row with `item_no` 0 per rejected request.

    One invalid item makes the whole request 'invalid'; a valid request for a meter without a model gets
    'no_model'. Models are joined before requests are exploded into items. `sizes` is passed to `join_lookup`.
    """
    validated = with_columns_no_pushdown(
        decode_requests(requests), is_valid=is_true(forall("items", _is_valid))
    )
    status = (
        when(~col("is_valid"), "invalid")
        .when(col("model_version").isNull(), "no_model")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    joined = join_lookup(validated, models, METER_KEY, "left", sizes=sizes).withColumn(
        "status", status
    )
    items = _explode_items(
        joined.withColumn("items", when(is_ok, col("items"))).filter(
            ~array_size("items").eqNullSafe(0)
        )
    )
    return predict(items.select("*", "item.*")).select(
        *REQUEST_COLUMNS,
        *("item_no", "status", *ITEM_COLUMNS),
        when(is_ok, col("prediction")).alias("prediction"),
        when(is_ok, col("model_version")).alias("model_version"),
    )


def _parse_item(members: Column) -> Column:
    def parse_feature(name: str) -> Column:
        text = (
            coalesce(members[name], lit("0"))
            if name in OPTIONAL_FEATURES
            else members[name]
        )
        return parse_number(text).alias(name)

    return struct(
        parse_time(members["Horodate"]).alias("horodate"),
        members["jour_de_la_semaine"].alias("jour_de_la_semaine"),
        *(parse_feature(name) for name in BASE_FEATURES),
    )


def _is_valid(item: Column) -> Column:
    return all_of(item[name].isNotNull() for name in ITEM_COLUMNS)


def _explode_items(decoded: DataFrame) -> DataFrame:
    exploded = decoded.select(
        "*", posexplode_outer("items").alias("item_no", "item")
    ).drop("items")
    return exploded.withColumn("item_no", coalesce(col("item_no") + 1, lit(0)))
