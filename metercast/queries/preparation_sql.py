"""SQL definitions of the queries that prepare training data."""

from metercast.queries.shared_sql import (
    CALENDAR_CTES,
    NOW,
    READINGS_CTES,
    WEATHER_CTES,
    calendar_columns,
    slot,
    build_query,
)

_LATEST_READINGS_CTES = (
    *READINGS_CTES,
    """latest_readings AS (
        SELECT entity_id, horodate, arg_max(valeur, reading_id) AS valeur FROM readings GROUP BY 1, 2)""",
)
_VACATION, _DAY_NAME, _HOLIDAY = calendar_columns("m.school_zone", slot("v.horodate"))


def _consumption_features_sql(source: str) -> str:
    is_slot_aligned = f"v.horodate = {slot('v.horodate')}"
    return f"""SELECT entity_id, v.horodate, valeur, coalesce(w.temperature_2m_mean, 15) AS temperature_2m_mean,
           coalesce(w.relative_humidity_mean, 70) AS relative_humidity_mean,
           coalesce(w.precipitation_sum, 0) AS precipitation_sum,
           CASE WHEN {is_slot_aligned} THEN {_VACATION} ELSE 0 END AS is_vacances,
           CASE WHEN {is_slot_aligned} THEN {_DAY_NAME} ELSE '' END AS jour_de_la_semaine,
           CASE WHEN {is_slot_aligned} THEN {_HOLIDAY} ELSE 0 END AS jour_ferie
    FROM {source} v JOIN meters m USING (entity_id) LEFT JOIN weather w USING (location_id, horodate)
    WHERE energy_domain = 'consumption'"""


def incremental_snapshot_ctes(
    store_table: str, today: str = "2024-05-07"
) -> tuple[str, ...]:
    """Return the CTEs for `snapshot`, which upserts actuals from `store_table` into the training history."""
    return (
        *WEATHER_CTES,
        *CALENDAR_CTES,
        f"""actuals AS (
            SELECT entity_id, target_timestamp AS horodate, actual_value AS valeur FROM {store_table}
            WHERE target_timestamp < TIMESTAMP '{today}' AND isfinite(actual_value) AND entity_id NOT IN (
                SELECT entity_id FROM train_history WHERE horodate >= TIMESTAMP '{today}' - INTERVAL 30 MINUTE))""",
        f"""snapshot AS (
            SELECT * EXCLUDE (row_id) FROM (
                SELECT *, 'new' AS origin, 0 AS row_id FROM ({_consumption_features_sql("actuals")})
                UNION ALL
                SELECT entity_id, horodate, valeur, temperature_2m_mean, relative_humidity_mean, precipitation_sum,
                       is_vacances, jour_de_la_semaine, jour_ferie, 'old', row_id
                FROM train_history JOIN meters USING (entity_id)
                WHERE energy_domain = 'consumption' AND horodate IS NOT NULL)
            QUALIFY row_number() OVER (PARTITION BY entity_id, horodate ORDER BY origin, row_id DESC) = 1)""",
    )


PREPARE_FIRST_SNAPSHOT = build_query(
    _LATEST_READINGS_CTES,
    WEATHER_CTES,
    CALENDAR_CTES,
    _consumption_features_sql("latest_readings"),
)

PREPARE_SOLAR_SNAPSHOT = build_query(
    _LATEST_READINGS_CTES,
    WEATHER_CTES,
    CALENDAR_CTES,
    f"""SELECT entity_id, v.horodate, valeur, coalesce(w.temperature_2m_mean, 15) AS temperature_2m_mean,
           coalesce(w.relative_humidity_mean, 70) AS relative_humidity_mean, solar_radiation, cloud_cover,
           {_VACATION} AS is_vacances, {_DAY_NAME} AS jour_de_la_semaine, {_HOLIDAY} AS jour_ferie
    FROM latest_readings v JOIN meters m USING (entity_id)
    LEFT JOIN weather w ON w.location_id = m.location_id AND w.horodate = date_trunc('hour', v.horodate)
    WHERE energy_domain = 'solar_production'""",
)

PREPARE_INCREMENTAL_SNAPSHOT = build_query(
    incremental_snapshot_ctes("prediction_store"), "SELECT * FROM snapshot"
)

PUBLISH_SNAPSHOTS = """
    SELECT energy_domain, area,
           min(horodate)::DATE || '_to_' || max(horodate)::DATE || '_train.parquet' AS snapshot_name,
           count(*) AS n_rows, count(DISTINCT entity_id) AS n_meters
    FROM (SELECT *, unnest(['archived', 'prepared']) AS area FROM train_history JOIN meters USING (entity_id))
    WHERE horodate IS NOT NULL AND (area = 'prepared' OR horodate < TIMESTAMP '2024-04-01') GROUP BY 1, 2"""

LATEST_SNAPSHOT = build_query(
    """best AS (
        SELECT * FROM (SELECT entity_id, unnest(data_keys) AS key FROM model_versions)
        WHERE (contains(key, '/prepared/') OR contains(key, '/reference/'))
              AND contains(key, 'train') AND suffix(key, '.parquet')
        QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY contains(key, '/prepared/') DESC,
                                   contains(key, '_to_') AND contains(key, '_train.parquet') DESC, key DESC) = 1)""",
    r"""SELECT entity_id, key AS snapshot_key, coalesce(NOT contains(key, '/prepared/'), false) AS from_reference,
           TRY_CAST(regexp_extract(key, '\d{4}-\d\d-\d\d_to_(\d{4}-\d\d-\d\d)_train\.parquet$', 1) AS DATE) AS end_date
    FROM (SELECT DISTINCT entity_id FROM model_versions) LEFT JOIN best USING (entity_id)""",
)

PREPARATION_RANGE = build_query(
    f"""ranges AS (
        SELECT entity_id, max(horodate) AS last_horodate,
               coalesce(last_horodate + INTERVAL 30 MINUTE, {NOW}) AS start_at,
               TIMESTAMP '2024-05-06 23:59:59.999999' AS end_at
        FROM meters LEFT JOIN train_history USING (entity_id) GROUP BY entity_id)""",
    """SELECT *, start_at <= end_at AS has_work,
           (SELECT count(*) FROM prediction_store s WHERE s.entity_id = r.entity_id AND isfinite(actual_value)
            AND target_timestamp BETWEEN start_at AND end_at) AS n_new_actuals
    FROM ranges r""",
)

ATTACH_ACTUALS = """
    SELECT row_id, h.entity_id, horodate, valeur, actual_value
    FROM train_history h LEFT JOIN prediction_store s ON s.entity_id = h.entity_id AND target_timestamp = horodate
         AND target_timestamp::DATE BETWEEN DATE '2024-04-13' AND DATE '2024-05-06' AND isfinite(actual_value)"""
