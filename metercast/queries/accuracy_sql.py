"""SQL definitions for the forecast accuracy queries."""

from metercast.queries.shared_sql import (
    ALERT_LEVEL,
    CALENDAR_CTES,
    BASE_FEATURES,
    PREDICTION_ACTUAL_CTES,
    PAYLOAD_ENTRIES_CTES,
    PROD_MODEL_CTES,
    READINGS_CTES,
    WEATHER_CTES,
    calendar_columns,
    r2,
    score,
    build_query,
)

REGRESSION_METRICS = build_query(
    PREDICTION_ACTUAL_CTES,
    f"""SELECT entity_id, coalesce(model_version, 'unknown') AS model_version, count(*) AS n_pairs,
           avg(abs(actual_value - prediction)) AS mae, avg(pow(actual_value - prediction, 2)) AS mse,
           sqrt(mse) AS rmse, {r2("actual_value", "prediction")} AS r2
    FROM pairs GROUP BY 1, 2""",
)

CLASSIFICATION_METRICS = build_query(
    PREDICTION_ACTUAL_CTES,
    """classed AS (
        SELECT entity_id, least(greatest(floor(actual_value / 500), 0), 9) AS actual,
               least(greatest(floor(prediction / 500), 0), 9) AS predicted, unnest(range(10)) AS class FROM pairs)""",
    """classes AS (
        SELECT entity_id, count(*) FILTER (actual = class) AS n,
               count(*) FILTER (actual = class AND predicted = class) AS hits,
               coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS precision, hits / n AS recall,
               coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
        FROM classed GROUP BY entity_id, class HAVING n > 0)""",
    """SELECT entity_id, sum(n)::BIGINT AS n_pairs, sum(hits) / n_pairs AS accuracy, avg(recall) AS balanced_accuracy,
           sum(precision * n) / n_pairs AS precision_weighted, sum(recall * n) / n_pairs AS recall_weighted,
           sum(f1 * n) / n_pairs AS f1_weighted
    FROM classes GROUP BY entity_id""",
)

FORECAST_ERROR_SUMMARY = build_query(
    PREDICTION_ACTUAL_CTES,
    """SELECT s.target_timestamp::DATE AS target_date, count(*) AS n_rows, count(p.prediction) AS n_pairs,
           avg(p.prediction) AS mean_prediction, avg(p.actual_value) AS mean_actual,
           avg(abs(p.prediction - p.actual_value)) AS mae,
           avg(100 * abs(p.prediction - p.actual_value) / nullif(p.prediction, 0)) AS relative_error_pct,
           avg(100 * abs(p.prediction - p.actual_value) / nullif(abs(p.actual_value), 0)) AS mape
    FROM prediction_store s LEFT JOIN pairs p USING (prediction_id) GROUP BY 1""",
)

ERROR_BY_WEATHER = build_query(
    PREDICTION_ACTUAL_CTES,
    WEATHER_CTES,
    """SELECT energy_domain, 5 * floor(temperature_2m_mean / 5)::BIGINT AS band_from, precipitation_sum > 0 AS is_wet,
           count(*) AS n_pairs, avg(prediction - actual_value) AS bias, avg(abs(prediction - actual_value)) AS mae,
           sqrt(avg(pow(prediction - actual_value, 2))) AS rmse
    FROM pairs JOIN meters m USING (entity_id)
    JOIN weather w ON w.location_id = m.location_id AND horodate = date_trunc('hour', target_timestamp)
    WHERE temperature_2m_mean IS NOT NULL AND precipitation_sum IS NOT NULL GROUP BY 1, 2, 3""",
)

ALERT_LEVELS = build_query(
    PREDICTION_ACTUAL_CTES,
    "days AS (SELECT DISTINCT entity_id, target_timestamp::DATE AS report_date FROM pairs)",
    f"""SELECT entity_id, report_date, energy_domain, count(*) AS n_pairs, {r2("actual_value", "prediction")} AS r2,
           {ALERT_LEVEL} AS alert_level
    FROM days JOIN meters USING (entity_id) JOIN pairs USING (entity_id)
    WHERE target_timestamp::DATE BETWEEN report_date - 6 AND report_date GROUP BY 1, 2, 3""",
)

_VACATION, _, _HOLIDAY = calendar_columns("m.school_zone", "slot_start")
_WEATHER_COLUMNS_SQL = ", ".join(BASE_FEATURES[:3])

ATTRIBUTE_FORECAST_ERRORS = build_query(
    READINGS_CTES,
    WEATHER_CTES,
    PAYLOAD_ENTRIES_CTES,
    CALENDAR_CTES,
    PROD_MODEL_CTES,
    f"""slots AS (
        SELECT entity_id, location_id, slot_start AS horodate, date_trunc('hour', slot_start) AS hour, actual,
               hour_levels, weights, {_VACATION} AS is_vacances, {_HOLIDAY} AS jour_ferie
        FROM (SELECT entity_id, slot_start, arg_max(valeur, reading_id) AS actual FROM readings GROUP BY 1, 2)
        JOIN meters m USING (entity_id) JOIN prod USING (entity_id) WHERE energy_domain = 'consumption')""",
    f"""skies AS (
        SELECT location_id, horodate AS hour, NULL::BIGINT AS payload_id, {_WEATHER_COLUMNS_SQL} FROM weather
        UNION ALL
        SELECT location_id, horodate, payload_id, {_WEATHER_COLUMNS_SQL} FROM payload_entries
        WHERE payload_kind = 'forecast' AND grain = 'hourly'
        QUALIFY row_number() OVER (PARTITION BY payload_id, horodate ORDER BY place DESC) = 1)""",
    f"""scores AS (
        SELECT entity_id, horodate, actual, payload_id, temperature_2m_mean AS t, {score(BASE_FEATURES)} AS x
        FROM slots JOIN skies USING (location_id, hour) WHERE {" + ".join(BASE_FEATURES[:3])} IS NOT NULL)""",
    """SELECT entity_id, (date_diff('microsecond', fetched_at, horodate) // 86400000000)::INT AS lead_days,
           count(*) AS n_cases, avg(abs(f.x - f.actual)) AS total_mae, avg(abs(o.x - o.actual)) AS model_mae,
           avg(abs(f.x - o.x)) AS weather_mae, avg(abs(f.t - o.t)) AS temperature_mae
    FROM scores f JOIN weather_payloads USING (payload_id) JOIN scores o USING (entity_id, horodate)
    WHERE o.payload_id IS NULL AND horodate >= fetched_at GROUP BY 1, 2""",
)
