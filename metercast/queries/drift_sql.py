"""SQL definitions for the drift queries."""

from metercast.queries.preparation_sql import (
    PREPARE_FIRST_SNAPSHOT,
    PREPARE_SOLAR_SNAPSHOT,
)
from metercast.queries.shared_sql import (
    BIN,
    COMPLETE_ROWS_CTES,
    BASE_FEATURES,
    HISTOGRAM,
    IS_CURRENT_STORE,
    NUMERIC_COLUMNS,
    PREDICTION_ACTUAL_CTES,
    PROD_MODEL_CTES,
    PSI,
    REFERENCE_CURRENT_CTES,
    WEATHER_CTES,
    relative_change_sql,
    unpivot_sql,
    psi_ctes,
    score,
    prediction_metrics_sql,
    stddev_sql,
    build_query,
)

_REFERENCE_CURRENT_JOIN = "measures r JOIN measures c USING (entity_id) WHERE c.is_current AND NOT r.is_current"


def meter_drift_ctes(source_table: str, min_current_rows: int = 96) -> tuple[str, ...]:
    """Build the CTEs for `verdicts`, which holds drift flags for meters with enough data to test.

    `source_table` must contain only complete rows and have an `is_current` column.
    """
    concept_drift_condition = " OR ".join(
        f"{relative_change_sql(metric)} > 0.15"
        for metric in ("mean", "std", "mae", "r2")
    )
    return (
        *PROD_MODEL_CTES,
        *psi_ctes("entity_id", source_table, BASE_FEATURES),
        f"""measures AS (
            SELECT entity_id, is_current, {prediction_metrics_sql("valeur")}
            FROM (SELECT *, CASE WHEN version_no IS NULL THEN 0.95 * valeur ELSE {score()} END AS prediction
                  FROM {source_table} LEFT JOIN prod USING (entity_id)) GROUP BY 1, 2)""",
        f"""verdicts AS (
            SELECT entity_id, mean_psi, data_drift, concept_drift, data_drift OR concept_drift AS overall_drift
            FROM (SELECT entity_id, {concept_drift_condition} AS concept_drift FROM {_REFERENCE_CURRENT_JOIN} AND c.n >= {min_current_rows})
            JOIN (SELECT entity_id, avg(psi) AS mean_psi, max(psi) > 0.1 AS data_drift FROM psi GROUP BY 1)
            USING (entity_id))""",
    )


def _distribution_gaps(keys: str, source_table: str) -> tuple[str, ...]:
    """Build the CTEs for `gaps`, which holds the KS statistic and Wasserstein distance per key.

    `source_table` must have `x` and `is_current` columns.
    """
    return (
        f"""steps AS (
            SELECT {keys}, sum(n) OVER own AS n_reference, sum(m) OVER own AS n_current,
                   abs(sum(n) OVER upto / sum(n) OVER own - sum(m) OVER upto / sum(m) OVER own) AS gap,
                   coalesce(lead(x) OVER upto - x, 0) AS width
            FROM (SELECT {keys}, x, count(*) FILTER (NOT is_current) AS n, count(*) FILTER (is_current) AS m
                  FROM {source_table} WHERE x IS NOT NULL GROUP BY {keys}, x)
            WINDOW own AS (PARTITION BY {keys}), upto AS (PARTITION BY {keys} ORDER BY x))""",
        f"""gaps AS (
            SELECT {keys}, n_reference::BIGINT AS n_reference, n_current::BIGINT AS n_current, max(gap) AS ks,
                   sum(gap * width) AS wasserstein
            FROM steps WHERE n_reference > 0 AND n_current > 0 GROUP BY ALL)""",
    )


MONITOR_DRIFT = build_query(
    COMPLETE_ROWS_CTES,
    meter_drift_ctes("complete"),
    """counts AS (
        SELECT entity_id, count(*) FILTER (NOT is_current) AS n_reference, count(*) FILTER (is_current) AS n_current
        FROM (SELECT DISTINCT entity_id FROM train_history) LEFT JOIN complete USING (entity_id) GROUP BY 1)""",
    "SELECT * FROM counts LEFT JOIN verdicts USING (entity_id)",
)

FEATURE_PSI = build_query(
    REFERENCE_CURRENT_CTES,
    psi_ctes("entity_id", "sides", NUMERIC_COLUMNS),
    "SELECT *, psi > 0.1 AS drift_detected FROM psi",
)

DATA_DRIFT = build_query(
    REFERENCE_CURRENT_CTES,
    "registered AS (SELECT * FROM sides JOIN meters USING (entity_id))",
    psi_ctes("energy_domain", "registered", NUMERIC_COLUMNS),
    f"""SELECT energy_domain, count(*) AS n_features, count(*) FILTER (psi > 0.1) AS n_drifted, avg(psi) AS mean_psi,
           max(psi) AS max_psi, n_drifted > 0 AS drift_detected
    FROM psi WHERE CASE energy_domain WHEN 'solar_production' THEN feature NOT IN ('valeur', 'precipitation_sum')
                   ELSE feature IN {BASE_FEATURES} END
    GROUP BY energy_domain""",
)

PSI_OVER_TIME = build_query(
    REFERENCE_CURRENT_CTES,
    f"""bins AS (
        SELECT *, {BIN} AS bin
        FROM (SELECT *, min(x) OVER (PARTITION BY feature) AS low, max(x) OVER (PARTITION BY feature) AS high
              FROM ({unpivot_sql("sides", "CASE WHEN is_current THEN horodate::DATE END AS report_date", BASE_FEATURES)})
              WHERE x IS NOT NULL))""",
    f"counted AS (SELECT report_date, feature, {HISTOGRAM} FROM bins GROUP BY 1, 2)",
    f"""days AS (
        SELECT c.report_date, feature, c.n AS n_values, {PSI} AS psi FROM counted r JOIN counted c USING (feature)
        WHERE r.report_date IS NULL AND c.report_date IS NOT NULL)""",
    "SELECT *, psi > 0.1 AS drift_detected, avg(psi) OVER (PARTITION BY report_date) AS day_mean_psi FROM days",
)


def _column_distance_ctes(numeric_columns: tuple[str, ...]) -> tuple[str, ...]:
    """Build the CTEs for `distances`, which holds drift distances for the numeric and calendar columns of `sides`."""
    return (
        f"numbers AS ({unpivot_sql('sides', 'entity_id, is_current', numeric_columns)})",
        *_distribution_gaps("entity_id, feature", "numbers"),
        """labels AS (
            SELECT entity_id, feature, label, count(*) FILTER (NOT is_current) AS n, count(*) FILTER (is_current) AS m
            FROM (SELECT entity_id, is_current, unnest(['is_vacances', 'jour_ferie', 'jour_de_la_semaine']) AS feature,
                         unnest([is_vacances::VARCHAR, jour_ferie::VARCHAR, jour_de_la_semaine]) AS label FROM sides)
            WHERE label IS NOT NULL GROUP BY 1, 2, 3)""",
        """shares AS (
            SELECT entity_id, feature, n / sum(n) OVER own AS p, m / sum(m) OVER own AS q FROM labels
            WINDOW own AS (PARTITION BY entity_id, feature) QUALIFY sum(n) OVER own > 0 AND sum(m) OVER own > 0)""",
        """distances AS (
            SELECT entity_id, feature AS column_name, ks, wasserstein / greatest(std, 0.001) AS distance
            FROM (SELECT entity_id, feature, stddev_pop(x) AS std FROM numbers WHERE NOT is_current GROUP BY 1, 2)
            JOIN gaps USING (entity_id, feature)
            UNION ALL
            SELECT entity_id, feature, NULL,
                   sqrt(greatest(sum(CASE WHEN p > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END
                                   + CASE WHEN q > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END) / 2, 0))
            FROM shares GROUP BY 1, 2)""",
    )


_DRIFT_FLAGS = """distance >= 0.1 AS column_drift,
    avg((distance >= 0.1)::INT) OVER (PARTITION BY entity_id) AS drift_share, drift_share >= 0.5 AS dataset_drift"""

DATASET_DRIFT_REPORT = build_query(
    REFERENCE_CURRENT_CTES,
    _column_distance_ctes(("valeur", *BASE_FEATURES[:3])),
    f"SELECT *, {_DRIFT_FLAGS} FROM distances",
)

SNAPSHOT_DRIFT_REPORT = build_query(
    f"""sides AS MATERIALIZED (
        SELECT * FROM (SELECT *, false AS is_current FROM train_history
                       UNION ALL BY NAME SELECT *, true AS is_current FROM ({PREPARE_FIRST_SNAPSHOT})
                       UNION ALL BY NAME SELECT *, true AS is_current FROM ({PREPARE_SOLAR_SNAPSHOT}))
        QUALIFY count(DISTINCT is_current) OVER (PARTITION BY entity_id) = 2)""",
    _column_distance_ctes(NUMERIC_COLUMNS[:6]),
    f"""profiles AS (
        SELECT entity_id, feature AS column_name, 2 * count(x) <= count(*) AS is_sparse, stddev_samp(x) > 1e-6 AS varies
        FROM ({unpivot_sql("sides", "entity_id, is_current", NUMERIC_COLUMNS)}) GROUP BY 1, 2, is_current
        UNION ALL SELECT DISTINCT entity_id, 'jour_de_la_semaine', false, true FROM sides)""",
    """statuses AS (
        SELECT entity_id, column_name, CASE
            WHEN if(energy_domain = 'consumption', column_name IN ('solar_radiation', 'cloud_cover'),
                    column_name = 'precipitation_sum') THEN 'not_shared'
            WHEN bool_or(is_sparse) THEN 'sparse' WHEN bool_or(varies) THEN 'kept' ELSE 'constant' END AS status
        FROM profiles JOIN meters USING (entity_id) GROUP BY 1, 2, energy_domain)""",
    f"""SELECT *, {_DRIFT_FLAGS}
    FROM statuses LEFT JOIN (SELECT *, 'kept' AS status FROM distances) USING (entity_id, column_name, status)""",
)

PREDICTION_DRIFT = build_query(
    f"""measures AS (
        SELECT entity_id, {IS_CURRENT_STORE} AS is_current, avg(prediction) AS mean, {stddev_sql("prediction")} AS std
        FROM prediction_store WHERE isfinite(prediction) GROUP BY 1, 2)""",
    f"""SELECT entity_id, r.mean AS ref_mean, c.mean AS cur_mean, r.std AS ref_std, c.std AS cur_std,
           {relative_change_sql("mean")} AS mean_drift, {relative_change_sql("std")} AS std_drift,
           mean_drift > 0.1 OR std_drift > 0.1 AS drift_detected
    FROM {_REFERENCE_CURRENT_JOIN}""",
)

CONCEPT_DRIFT = build_query(
    PREDICTION_ACTUAL_CTES,
    f"""measures AS (
        SELECT entity_id, {IS_CURRENT_STORE} AS is_current, {prediction_metrics_sql("actual_value")}
        FROM pairs GROUP BY 1, 2)""",
    f"""SELECT entity_id,
           (SELECT count(*) FROM prediction_store s WHERE s.entity_id = r.entity_id) - r.n - c.n AS n_skipped,
           r.mae AS ref_mae, c.mae AS cur_mae, r.r2 AS ref_r2, c.r2 AS cur_r2, {relative_change_sql("mae")} AS mae_drift,
           {relative_change_sql("r2")} AS r2_drift, mae_drift > 0.15 OR r2_drift > 0.15 AS performance_drift,
           {relative_change_sql("mean")} > 0.15 OR {relative_change_sql("std")} > 0.15 AS prediction_drift,
           performance_drift OR prediction_drift AS drift_detected
    FROM {_REFERENCE_CURRENT_JOIN}""",
)

RESIDUAL_DRIFT = build_query(
    PREDICTION_ACTUAL_CTES,
    f"""residuals AS (
        SELECT energy_domain, {IS_CURRENT_STORE} AS is_current, actual_value - prediction AS x
        FROM pairs JOIN meters USING (entity_id))""",
    _distribution_gaps("energy_domain", "residuals"),
    "SELECT *, ks > 1.358 * sqrt((n_reference + n_current) / (n_reference * n_current)) AS drift_detected FROM gaps",
)


def _score_with_weather_sql(timestamp_expr: str, defaults: tuple[int, ...]) -> str:
    weather_columns_sql = ", ".join(
        f"coalesce({name}, {default}) AS {name}"
        for name, default in zip(BASE_FEATURES[:3], defaults, strict=True)
    )
    return f"""SELECT *, CASE WHEN version_no IS NOT NULL THEN {score(BASE_FEATURES[:3])} END AS prediction
        FROM (SELECT prediction_id, entity_id, target_timestamp AS horodate, {weather_columns_sql}
              FROM prediction_store JOIN meters m USING (entity_id)
              LEFT JOIN weather w ON w.location_id = m.location_id AND w.horodate = {timestamp_expr}
              WHERE target_timestamp < TIMESTAMP '2024-05-07')
        LEFT JOIN prod USING (entity_id)"""


TRAIN_SERVE_SKEW = build_query(
    WEATHER_CTES,
    PROD_MODEL_CTES,
    f"trained AS ({_score_with_weather_sql('target_timestamp', (15, 70, 0))})",
    f"served AS ({_score_with_weather_sql('time_bucket(INTERVAL 1 HOUR, target_timestamp)', (20, 50, 0))})",
    f"""SELECT t.entity_id, count(*) AS n_rows,
           count(*) FILTER ({" OR ".join(f"t.{name} <> s.{name}" for name in BASE_FEATURES[:3])}) AS n_differing,
           avg(abs(t.temperature_2m_mean - s.temperature_2m_mean)) AS mean_temperature_gap,
           avg(abs(t.prediction - s.prediction)) AS mean_score_gap
    FROM trained t JOIN served s USING (prediction_id) GROUP BY 1""",
)

_SIDE_METRICS = {
    f"monitoring_{split}_{metric}": (
        f"sqrt({table_alias}.mse)" if metric == "rmse" else f"{table_alias}.{metric}"
    )
    for split, table_alias in (("train", "r"), ("test", "c"))
    for metric in ("mae", "mse", "rmse", "r2")
}
_RUN_METRICS = {
    **_SIDE_METRICS,
    "monitoring_drift_mean_drift": relative_change_sql("mean"),
    "monitoring_drift_std_drift": relative_change_sql("std"),
    "monitoring_drift_drift_detected": f"({relative_change_sql('mean')} > 0.1 OR {relative_change_sql('std')} > 0.1)::DOUBLE",
}
TRAIN_MONITORING_METRICS = build_query(
    COMPLETE_ROWS_CTES,
    PROD_MODEL_CTES,
    f"""measures AS (
        SELECT entity_id, is_current, {prediction_metrics_sql("valeur")}
        FROM (SELECT *, {score()} AS prediction FROM complete JOIN prod USING (entity_id)) GROUP BY 1, 2)""",
    f"""SELECT entity_id, unnest({list(_RUN_METRICS)}) AS metric_name,
           unnest([{", ".join(_RUN_METRICS.values())}]) AS metric_value
    FROM {_REFERENCE_CURRENT_JOIN}""",
)
