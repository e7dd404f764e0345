"""SQL definitions for the queries that score rows and requests."""

from metercast.queries.shared_sql import (
    RESPONSES_CTES,
    CALENDAR_CTES,
    BASE_FEATURES,
    WEATHER_FORECAST_CTES,
    NOW,
    NUMERIC_COLUMNS,
    PROD_MODEL_CTES,
    REQUEST_ITEMS_CTES,
    WEATHER_CTES,
    calendar_columns,
    feature_value,
    score,
    build_query,
)

_WEATHER_DEFAULTS = {
    "temperature_2m_mean": 20,
    "relative_humidity_mean": 50,
    "precipitation_sum": 0,
}


def _inference_frame_ctes(
    start: str, weather_table: str, defaults: dict[str, int]
) -> tuple[str, ...]:
    """Build the CTEs for `frame`, which holds 144 half-hourly feature rows per meter."""
    vacation, day_name, holiday = calendar_columns("g.school_zone", "g.horodate")
    return (
        *CALENDAR_CTES,
        f"grid AS (SELECT *, TIMESTAMP '{start}' + unnest(range(144)) * INTERVAL 30 MINUTE AS horodate FROM meters)",
        f"""frame AS (
            SELECT entity_id, g.horodate,
                   {", ".join(f"coalesce(w.{name}, {default}) AS {name}" for name, default in defaults.items())},
                   {vacation} AS is_vacances, {day_name} AS jour_de_la_semaine, {holiday} AS jour_ferie
            FROM grid g LEFT JOIN {weather_table} w
                 ON w.location_id = g.location_id AND w.horodate = date_trunc('hour', g.horodate))""",
    )


INFERENCE_FRAME = build_query(
    WEATHER_FORECAST_CTES,
    _inference_frame_ctes("2024-05-08 00:00:00", "forecast", _WEATHER_DEFAULTS),
    "SELECT *, hour(horodate)::INT AS heure, day(horodate)::INT AS jour FROM frame",
)

FORECAST_AND_STORE = build_query(
    WEATHER_FORECAST_CTES,
    PROD_MODEL_CTES,
    _inference_frame_ctes("2024-05-07 03:30:00", "forecast", _WEATHER_DEFAULTS),
    f"""SELECT f.entity_id, horodate AS target_timestamp,
           (row_number() OVER (PARTITION BY f.entity_id ORDER BY horodate))::INT AS prediction_index,
           {score(BASE_FEATURES)} AS prediction, version_no::VARCHAR AS model_version, prod.run_id, prediction_id AS kept_id
    FROM frame f JOIN prod USING (entity_id) JOIN meters USING (entity_id)
    LEFT JOIN prediction_store s ON s.entity_id = f.entity_id AND s.target_timestamp = horodate
    WHERE energy_domain = 'consumption'""",
)

FORECAST_SOLAR_AND_STORE = build_query(
    WEATHER_FORECAST_CTES,
    WEATHER_CTES,
    PROD_MODEL_CTES,
    _inference_frame_ctes("2024-05-07 03:30:00", "forecast", _WEATHER_DEFAULTS),
    f"""sky AS (
        SELECT location_id, hour(horodate) AS hour, arg_max(solar_radiation, horodate) AS solar_radiation,
               arg_max(cloud_cover, horodate) AS cloud_cover
        FROM weather WHERE horodate < {NOW} GROUP BY 1, 2)""",
    f"""SELECT f.entity_id, horodate AS target_timestamp, solar_radiation, cloud_cover,
           {score(tuple(name for name in NUMERIC_COLUMNS[1:] if name != "precipitation_sum"))} AS prediction,
           version_no::VARCHAR AS model_version, prod.run_id, prediction_id AS kept_id
    FROM frame f JOIN prod USING (entity_id) JOIN meters m USING (entity_id)
    LEFT JOIN sky ON sky.location_id = m.location_id AND sky.hour = hour(horodate)
    LEFT JOIN prediction_store s ON s.entity_id = f.entity_id AND s.target_timestamp = horodate
    WHERE energy_domain = 'solar_production'""",
)

BACKFILL_FORECASTS = build_query(
    WEATHER_CTES,
    PROD_MODEL_CTES,
    _inference_frame_ctes(
        "2024-04-29 14:30:00",
        "weather",
        {**_WEATHER_DEFAULTS, "solar_radiation": 0, "cloud_cover": 0},
    ),
    f"""SELECT f.entity_id, horodate AS target_timestamp, {score()} AS prediction, version_no::VARCHAR AS model_version,
           s.prediction AS old_prediction, actual_value
    FROM frame f JOIN prod USING (entity_id)
    LEFT JOIN prediction_store s ON s.entity_id = f.entity_id AND s.target_timestamp = horodate""",
)

BATCH_SCORE = build_query(
    PROD_MODEL_CTES,
    f"""SELECT row_id, entity_id, version_no::VARCHAR AS model_version, {score()} AS prediction,
           greatest(prediction, 0) AS clipped_prediction,
           coalesce(len(list_filter(weights, lambda t: {feature_value(NUMERIC_COLUMNS[1:])} IS NULL)), 0)::INT
           AS n_features_lacking
    FROM train_history JOIN prod USING (entity_id) WHERE horodate IS NOT NULL""",
)

VALIDATE_REQUESTS = build_query(
    REQUEST_ITEMS_CTES,
    """SELECT request_id, item_no, CASE
        WHEN horodate IS NULL THEN 'bad_time'
        WHEN NOT is_valid THEN 'bad_field'
        WHEN temperature_2m_mean NOT BETWEEN -30 AND 50 OR relative_humidity_mean NOT BETWEEN 0 AND 100
               THEN 'out_of_range'
        ELSE 'ok' END AS verdict
    FROM request_items
    UNION ALL SELECT request_id, 0, 'bad_body' FROM requests WHERE NOT is_array""",
)

SCORE_REQUEST_BATCHES = build_query(RESPONSES_CTES, "SELECT * FROM answers")
