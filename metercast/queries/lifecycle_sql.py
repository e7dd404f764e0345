"""SQL definitions of the model promotion, retraining and daily pipeline queries."""

from metercast.queries.drift_sql import meter_drift_ctes
from metercast.queries.preparation_sql import incremental_snapshot_ctes
from metercast.queries.shared_sql import (
    COMPLETE_ROWS_CTES,
    INGESTED_STORE_CTES,
    IS_COMPLETE,
    NOW,
    PREDICTION_ACTUAL_CTES,
    PROD_MODEL_CTES,
    READINGS_CTES,
    logged_metric_sql,
    r2,
    score,
    build_query,
)


def _days_since(timestamp: str) -> str:
    return f"floor(date_diff('microsecond', {timestamp}, {NOW}) / 86400e6)::BIGINT"


def _is_better_than(challenger: str, champion: str) -> str:
    is_better = f"CASE v.metric_used WHEN 'accuracy' THEN {challenger} > {champion} ELSE {challenger} < {champion} END"
    return f"({challenger} IS NOT NULL AND coalesce({is_better}, true))"


_VERSIONS_CTE = f"""versions AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY version_no) AS place,
           list_filter(['mae', 'rmse', 'accuracy'], lambda name: {logged_metric_sql("name", "v")} IS NOT NULL)[1] AS metric_used
    FROM model_versions v)"""

PROMOTE_MODELS = build_query(
    PROD_MODEL_CTES,
    _VERSIONS_CTE,
    f"""duels AS (
        SELECT entity_id, unnest([0, 5]) AS min_improvement, v.version_no AS new_version, p.version_no AS prod_version,
               metric_used, {logged_metric_sql("metric_used", "v")} AS own, {logged_metric_sql("metric_used", "p")} AS other
        FROM (FROM versions QUALIFY place = max(place) OVER (PARTITION BY entity_id)) v
        LEFT JOIN prod p USING (entity_id))""",
    f"""SELECT entity_id, min_improvement, new_version, prod_version, metric_used, own - other AS improvement,
           CASE WHEN other = 0 THEN 0 WHEN metric_used = 'accuracy' THEN 100 * improvement / abs(other)
                ELSE abs(100 * improvement / abs(other)) END AS improvement_pct,
           CASE WHEN prod_version IS NOT NULL AND NOT {_is_better_than("own", "other")} THEN 'model_not_better'
                WHEN improvement_pct < min_improvement THEN 'insufficient_improvement' ELSE 'promoted' END AS decision,
           CASE decision WHEN 'promoted' THEN new_version ELSE prod_version END AS prod_after
    FROM duels v""",
)

PROMOTION_REPLAY = build_query(
    _VERSIONS_CTE,
    f"""replay AS (
        SELECT entity_id, version_no, metric_used, NULL::BIGINT AS champion_before, true AS promoted,
               version_no AS champion_after, place
        FROM versions WHERE place = 1
        UNION ALL
        SELECT v.entity_id, v.version_no, v.metric_used, c.version_no,
               {_is_better_than(logged_metric_sql("v.metric_used", "v"), logged_metric_sql("v.metric_used", "c"))} AS wins,
               CASE WHEN wins THEN v.version_no ELSE c.version_no END, v.place
        FROM replay r JOIN versions v ON v.entity_id = r.entity_id AND v.place = r.place + 1
        JOIN versions c ON c.entity_id = r.entity_id AND c.version_no = r.champion_after)""",
    "SELECT * EXCLUDE (place) FROM replay",
)

CHALLENGER_BACKTEST = build_query(
    COMPLETE_ROWS_CTES,
    PROD_MODEL_CTES,
    f"""results AS (
        SELECT entity_id, version_no, count(*) AS n_rows, avg(abs(valeur - prediction)) AS mae,
               {r2("valeur", "prediction")} AS r2, any_value(run_id) IN (SELECT run_id FROM prod) AS is_prod
        FROM (SELECT *, {score()} AS prediction FROM complete JOIN model_versions USING (entity_id) WHERE is_current)
        GROUP BY 1, 2)""",
    """SELECT *, coalesce(r2 + 1e-12 >= max(r2) FILTER (is_prod) OVER (PARTITION BY entity_id), true) AS accepted
    FROM results""",
)

RETRAIN_DECISION = build_query(
    PROD_MODEL_CTES,
    "trainings AS (SELECT entity_id, max(trained_at) AS last_trained_at FROM model_versions GROUP BY 1)",
    f"""SELECT entity_id, coalesce({logged_metric_sql("'overall_drift_detected'", "prod")} <> 0, false) AS drift_detected,
           last_trained_at, {_days_since("last_trained_at")} AS days_since,
           CASE WHEN last_trained_at IS NULL THEN 'never_trained' WHEN drift_detected THEN 'drift'
                WHEN days_since > 1 THEN 'stale' ELSE 'fresh' END AS reason, reason <> 'fresh' AS retrain
    FROM meters LEFT JOIN prod USING (entity_id) LEFT JOIN trainings USING (entity_id)""",
)

RETRAIN_TRIGGERS = build_query(
    PROD_MODEL_CTES,
    PREDICTION_ACTUAL_CTES,
    READINGS_CTES,
    f"""recent AS (
        SELECT entity_id, {r2("actual_value", "prediction")} AS r2 FROM pairs
        WHERE target_timestamp >= TIMESTAMP '2024-04-30' GROUP BY 1)""",
    """examples AS (
        SELECT entity_id, count(DISTINCT horodate) FILTER (horodate > trained_at) AS n_new
        FROM prod LEFT JOIN readings USING (entity_id) GROUP BY 1)""",
    f"""SELECT entity_id, {_days_since("trained_at")} AS age_days, n_new, r2,
           CASE WHEN r2 < CASE energy_domain WHEN 'solar_production' THEN 0.90 ELSE 0.88 END THEN 'low_r2'
                WHEN age_days >= 7 THEN 'cycle' ELSE 'none' END AS trigger_reason,
           trigger_reason <> 'none' AND n_new >= 1000 AS retrain
    FROM meters JOIN prod USING (entity_id) JOIN examples USING (entity_id) LEFT JOIN recent USING (entity_id)""",
)

DAILY_CYCLE = build_query(
    INGESTED_STORE_CTES,
    incremental_snapshot_ctes("ingested_store"),
    f"""compared AS (
        SELECT * FROM (SELECT *, false AS is_current FROM train_history
                       UNION ALL BY NAME SELECT *, true AS is_current FROM snapshot WHERE origin = 'new')
        WHERE {IS_COMPLETE})""",
    meter_drift_ctes("compared"),
    f"""SELECT entity_id,
           (SELECT count(*) FROM ingested_store s WHERE s.entity_id = m.entity_id
                  AND isfinite(actual_value)) AS n_actuals,
           (SELECT count(*) FROM snapshot s WHERE s.entity_id = m.entity_id) AS n_snapshot,
           coalesce(overall_drift, false) AS drift_detected,
           drift_detected OR entity_id NOT IN (
               SELECT entity_id FROM model_versions WHERE trained_at > {NOW} - INTERVAL 48 HOUR) AS retrain,
           CASE WHEN entity_id IN (SELECT entity_id FROM prod) THEN 144 ELSE 0 END::BIGINT AS n_forecasts
    FROM meters m LEFT JOIN verdicts USING (entity_id) WHERE energy_domain = 'consumption'""",
)
