"""SQL definitions of the queries on raw readings."""

from metercast.queries.shared_sql import (
    PARSED_READINGS_CTES,
    READINGS_CTES,
    build_query,
)

READ_READINGS = build_query(READINGS_CTES, "SELECT * FROM readings")

LATEST_READING_PER_SLOT = build_query(
    READINGS_CTES,
    """SELECT entity_id, slot_start, reading_id, horodate, valeur, count(*) OVER slot AS n_readings FROM readings
    WINDOW slot AS (PARTITION BY entity_id, slot_start) QUALIFY reading_id = max(reading_id) OVER slot""",
)

MATCH_PREDICTIONS_ACTUALS = build_query(
    READINGS_CTES,
    """SELECT reading_id, prediction_id, r.entity_id, target_timestamp, prediction, valeur
    FROM (SELECT *, min(horodate) OVER (PARTITION BY entity_id) AS earliest FROM readings) r
    JOIN prediction_store s ON s.entity_id = r.entity_id AND target_timestamp = slot_start
    WHERE target_timestamp >= earliest""",
)

VALIDATE_READINGS = build_query(
    PARSED_READINGS_CTES,
    "marked AS (SELECT *, horodate IS NOT NULL AND valeur IS NOT NULL AS is_usable FROM parsed_readings)",
    """SELECT entity_id, count(*) AS n_rows, count(*) FILTER (horodate IS NULL) AS n_bad_time,
           count(*) FILTER (valeur IS NULL) AS n_bad_value, count(*) FILTER (is_usable) AS n_valid,
           n_valid - count(DISTINCT horodate) FILTER (is_usable) AS n_duplicates,
           count(*) FILTER (is_usable AND valeur NOT BETWEEN 0 AND 10000) AS n_out_of_range,
           100 * (n_rows - n_valid) / n_rows AS unusable_pct, unusable_pct <= 5 AS is_valid
    FROM marked GROUP BY entity_id""",
)

READING_CADENCE = build_query(
    READINGS_CTES,
    """steps AS (
        SELECT entity_id, date_diff('second', horodate, lead(horodate) OVER (PARTITION BY entity_id ORDER BY horodate))
               AS step
        FROM (SELECT DISTINCT entity_id, horodate FROM readings))""",
    """modal AS (
        SELECT entity_id, step AS modal_step_seconds FROM steps WHERE step IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY count(*) DESC, step) = 1)""",
    """SELECT entity_id, count(*) AS n_times, modal_step_seconds, max(step) AS longest_step_seconds,
           count(*) FILTER (step > modal_step_seconds) AS n_longer_steps
    FROM steps LEFT JOIN modal USING (entity_id) GROUP BY entity_id, modal_step_seconds""",
)
