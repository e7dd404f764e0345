"""SQL definitions for the weather and calendar enrichment queries."""

from metercast.queries.shared_sql import (
    CALENDAR_CTES,
    BASE_FEATURES,
    HOLIDAYS_CTES,
    PAYLOAD_ENTRIES_CTES,
    SCHOOL_PERIODS_CTES,
    READINGS_CTES,
    WEATHER_CTES,
    build_query,
)

_WEATHER_CHECKS_CTES = (
    *WEATHER_CTES,
    f"""checks AS (
        SELECT location_id, count(*) AS n_records, min(horodate) AS first_at, max(horodate) AS last_at,
               [{", ".join(f"100 * count(*) FILTER ({name} IS NULL) / count(*)" for name in BASE_FEATURES[:3])}] AS missing,
               count(*) FILTER (relative_humidity_mean NOT BETWEEN 0 AND 100) > 0 AS has_bad_humidity,
               count(*) FILTER (temperature_2m_mean NOT BETWEEN -30 AND 50) > 0 AS has_odd_temperature,
               avg(temperature_2m_mean) AS temperature_mean, min(temperature_2m_mean) AS temperature_min,
               max(temperature_2m_mean) AS temperature_max, sum(precipitation_sum) AS precipitation_total
        FROM weather GROUP BY location_id)""",
)

WEATHER_INGEST = build_query(
    PAYLOAD_ENTRIES_CTES,
    """SELECT * EXCLUDE (place) FROM payload_entries QUALIFY row_number() OVER (
        PARTITION BY location_id, payload_kind, grain, horodate ORDER BY payload_id DESC, place DESC) = 1""",
)

VALIDATE_WEATHER = build_query(
    _WEATHER_CHECKS_CTES,
    """modal AS (
        SELECT location_id, step AS modal_step_seconds
        FROM (SELECT location_id,
                     date_sub('second', horodate,
                            lead(horodate) OVER (PARTITION BY location_id ORDER BY horodate)) AS step
              FROM weather)
        WHERE step IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY count(*) DESC, step) = 1)""",
    """SELECT location_id, n_records, first_at, last_at, modal_step_seconds,
           (len(list_filter(missing, lambda pct: pct > 5)) + has_bad_humidity::INT)::INT AS n_errors,
           (len(list_filter(missing, lambda pct: pct > 0 AND pct <= 5)) + has_odd_temperature::INT
            + coalesce(modal_step_seconds NOT IN (3600, 86400), false)::INT)::INT AS n_warnings,
           n_errors = 0 AS is_valid, temperature_mean, temperature_min, temperature_max, precipitation_total
    FROM checks LEFT JOIN modal USING (location_id)""",
)

WEATHER_BY_LOCATION = build_query(
    READINGS_CTES,
    _WEATHER_CHECKS_CTES,
    """SELECT reading_id, location_id, entity_id, horodate, valeur,
           temperature_2m_mean, relative_humidity_mean, precipitation_sum
    FROM readings JOIN meters USING (entity_id) JOIN checks USING (location_id)
    LEFT JOIN weather USING (location_id, horodate)
    WHERE list_max(missing) <= 5 AND NOT has_bad_humidity""",
)

SCHOOL_PERIODS = build_query(SCHOOL_PERIODS_CTES, "SELECT * FROM periods")

PUBLIC_HOLIDAYS = build_query(
    HOLIDAYS_CTES, "SELECT *, (holiday_date IS NOT NULL)::INT AS is_ferie FROM holidays"
)

CALENDAR_GRID = build_query(
    CALENDAR_CTES,
    """grid AS (
        SELECT unnest(['A', 'B', 'C']) AS school_zone, horodate
        FROM (SELECT unnest(generate_series(min(cal_date)::TIMESTAMP, max(cal_date)::TIMESTAMP, INTERVAL 30 MINUTE))
                     AS horodate FROM school_days))""",
    """SELECT g.school_zone, horodate, (period_name IS NOT NULL)::INT AS is_vacances,
           coalesce(period_name, '') AS nom_vacances, dayname(horodate) AS jour_de_la_semaine,
           (EXISTS (SELECT 1 FROM holidays WHERE holiday_date = horodate::DATE))::INT AS jour_ferie
    FROM grid g LEFT JOIN periods p ON p.school_zone = g.school_zone AND horodate BETWEEN start_date AND end_date""",
)
