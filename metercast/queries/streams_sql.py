"""SQL definitions of each streaming query's result after all input has been processed."""

from metercast.queries.shared_sql import (
    ALERT_LEVEL,
    RESPONSES_CTES,
    BIN,
    DROP_MATCHES_CTES,
    BASE_FEATURES,
    HISTOGRAM,
    PREDICTION_ACTUAL_CTES,
    PSI,
    READINGS_CTES,
    REQUEST_ITEMS_CTES,
    latest_writes_cte,
    unpivot_sql,
    r2,
    build_query,
)
from metercast.queries.store_sql import REPLAY_STORE_WRITES

STREAM_DROP_FILES = build_query(
    DROP_MATCHES_CTES,
    "SELECT prediction_id, entity_id, target_timestamp, valeur AS actual_value, file_id, n_files FROM last_matches",
)

STREAM_MATCH_UPSERT = build_query(
    READINGS_CTES,
    """latest AS (
        SELECT entity_id, slot_start AS target_timestamp, arg_max(valeur, reading_id) AS valeur,
               max(reading_id) AS reading_id
        FROM readings GROUP BY 1, 2)""",
    """SELECT prediction_id, entity_id, target_timestamp, prediction, coalesce(valeur, actual_value) AS actual_value,
           reading_id
    FROM prediction_store LEFT JOIN latest USING (entity_id, target_timestamp)""",
)

STREAM_STORE_WRITES = build_query(
    latest_writes_cte("prediction"),
    latest_writes_cte("actual"),
    """SELECT entity_id, target_timestamp, coalesce(p.new_value, s.prediction) AS prediction,
           CASE WHEN p.write_id IS NULL THEN s.model_version ELSE p.model_version END AS model_version,
           CASE WHEN p.write_id IS NULL THEN s.run_id ELSE p.run_id END AS run_id,
           CASE WHEN a.write_id IS NULL THEN s.actual_value ELSE a.new_value END AS actual_value,
           s.prediction_id IS NULL AS is_new
    FROM last_prediction p FULL JOIN last_actual a USING (entity_id, target_timestamp)
    LEFT JOIN prediction_store s USING (entity_id, target_timestamp)""",
)

_DAILY_METRICS = f"""entity_id, target_timestamp::DATE AS target_date, count(*) AS n_pairs,
    avg(prediction - actual_value) AS bias, avg(abs(prediction - actual_value)) AS mae,
    sqrt(avg(pow(prediction - actual_value, 2))) AS rmse, {r2("actual_value", "prediction")} AS r2"""

STREAM_METRICS = build_query(
    PREDICTION_ACTUAL_CTES, f"SELECT {_DAILY_METRICS} FROM pairs GROUP BY 1, 2"
)

STREAM_STORE_METRICS = build_query(
    PREDICTION_ACTUAL_CTES,
    f"replayed AS ({REPLAY_STORE_WRITES})",
    f"""at_last AS (
        SELECT {_DAILY_METRICS} FROM replayed WHERE isfinite(prediction) AND isfinite(actual_value) GROUP BY 1, 2)""",
    "at_first AS (SELECT entity_id, target_timestamp::DATE AS target_date, count(*) AS n FROM pairs GROUP BY 1, 2)",
    """SELECT entity_id, target_date, coalesce(n, 0) AS n_pairs_before, coalesce(n_pairs, 0) AS n_pairs,
           bias, mae, rmse, r2
    FROM at_first FULL JOIN at_last USING (entity_id, target_date)""",
)

STREAM_DAY_VERDICTS = build_query(
    PREDICTION_ACTUAL_CTES,
    f"""SELECT entity_id, target_timestamp::DATE AS target_date, count(*) AS n_pairs,
           {r2("actual_value", "prediction")} AS r2, energy_domain, {ALERT_LEVEL} AS alert_level,
           CASE WHEN target_date + 3 <= (SELECT max(target_timestamp) FROM pairs) THEN alert_level END AS issued_level,
           0::BIGINT AS n_late_pairs
    FROM pairs JOIN meters USING (entity_id) GROUP BY 1, 2, 5""",
)

STREAM_READING_OUTAGES = build_query(
    READINGS_CTES,
    """SELECT entity_id, slot_start + INTERVAL 30 MINUTE AS gap_start,
           lead(slot_start) OVER (PARTITION BY entity_id ORDER BY slot_start) - INTERVAL 30 MINUTE AS gap_end,
           date_diff('minute', gap_start, gap_end) // 30 + 1 AS n_slots
    FROM (SELECT DISTINCT entity_id, slot_start FROM readings) QUALIFY gap_end >= gap_start""",
)

STREAM_SCORE = build_query(
    RESPONSES_CTES, "SELECT * EXCLUDE (status) FROM answers WHERE status = 'ok'"
)

STREAM_REQUEST_DRIFT = build_query(
    REQUEST_ITEMS_CTES,
    "accepted AS (SELECT * FROM request_items JOIN requests USING (request_id) WHERE is_valid)",
    f"known AS ({unpivot_sql('train_history', 'NULL::DATE AS received_date', BASE_FEATURES[:3])})",
    f"asked AS ({unpivot_sql('accepted', 'received_at::DATE AS received_date', BASE_FEATURES[:3])})",
    "ranges AS (SELECT feature, min(x) AS low, max(x) AS high FROM known GROUP BY 1)",
    f"""counted AS (
        SELECT received_date, feature, {HISTOGRAM}
        FROM (SELECT *, {BIN} AS bin FROM (FROM known UNION ALL FROM asked) JOIN ranges USING (feature)
               WHERE x IS NOT NULL)
        GROUP BY 1, 2)""",
    f"""SELECT c.received_date, feature, c.n AS n_values, {PSI} AS psi, psi > 0.1 AS drift_detected
    FROM counted r JOIN counted c USING (feature) WHERE r.received_date IS NULL AND c.received_date IS NOT NULL""",
)
