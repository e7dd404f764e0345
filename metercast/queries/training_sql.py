"""SQL definitions of the queries that encode the training table."""

from metercast.queries.shared_sql import BASE_FEATURES, unpivot_sql, build_query

_STANDARDIZED_NAMES = (
    "temperature_z",
    "humidity_z",
    "precipitation_z",
    "is_vacances_z",
    "jour_ferie_z",
)
_INPUT_FEATURES = (
    *BASE_FEATURES,
    "horodate_month",
    "horodate_hour",
    "horodate_weekday",
    "horodate_is_weekend",
)
_DATE_PARTS = """month(horodate)::INT AS horodate_month, hour(horodate)::INT AS horodate_hour,
    (isodow(horodate) - 1)::INT AS horodate_weekday,
    coalesce(isodow(horodate) > 5, false)::INT AS horodate_is_weekend"""


def _standardization_ctes(
    features: tuple[str, ...], aliases: tuple[str, ...]
) -> tuple[str, ...]:
    """Build the CTEs for `standardized`, which scales `features` by training statistics and names them `aliases`."""
    columns = (
        f"max(z) FILTER (feature = '{feature}') AS {alias}"
        for feature, alias in zip(features, aliases, strict=True)
    )
    return (
        f"marked AS (SELECT *, {_DATE_PARTS}, horodate < TIMESTAMP '2024-04-01' AS is_training FROM train_history)",
        f"cells AS ({unpivot_sql('marked', 'row_id, is_training', features)})",
        """means AS (
            SELECT feature, CASE WHEN min(x) = max(x) THEN min(x) ELSE avg(x) END AS mean
            FROM cells WHERE is_training GROUP BY 1)""",
        "filled AS (SELECT *, coalesce(x, mean) AS y FROM cells LEFT JOIN means USING (feature))",
        """scales AS (
            SELECT feature, coalesce(nullif(stddev_pop(y), 0), 1) AS scale FROM filled WHERE is_training GROUP BY 1)""",
        f"""standardized AS (
            SELECT row_id, {", ".join(columns)}
            FROM (SELECT *, (y - mean) / scale AS z FROM filled LEFT JOIN scales USING (feature)) GROUP BY row_id)""",
    )


TRANSFORM_NEW_DATA = build_query(
    _standardization_ctes(_INPUT_FEATURES, _INPUT_FEATURES),
    "SELECT s.* FROM standardized s JOIN marked USING (row_id) WHERE NOT is_training",
)

PREPROCESS_FEATURES = build_query(
    _standardization_ctes(BASE_FEATURES, _STANDARDIZED_NAMES),
    """categories AS (
        SELECT coalesce(list_sort(list(DISTINCT jour_de_la_semaine))[2:], []) AS labels
        FROM marked WHERE is_training AND jour_de_la_semaine IS NOT NULL)""",
    """SELECT s.*, list_transform(labels,
           lambda label: (label IS NOT DISTINCT FROM jour_de_la_semaine)::INT) AS day_onehot
    FROM standardized s JOIN (SELECT *, (SELECT labels FROM categories) AS labels FROM train_history) USING (row_id)""",
)

DATE_FEATURES = f"""
    SELECT row_id, {_DATE_PARTS}, day(horodate)::INT AS jour,
           CASE WHEN jour_de_la_semaine IS NOT NULL
                THEN dense_rank() OVER (ORDER BY jour_de_la_semaine NULLS LAST) - 1 END::INT AS day_code
    FROM train_history"""
