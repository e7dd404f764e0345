"""SQL definitions of the data quality queries for the training table."""

from metercast.queries.shared_sql import (
    COMPLETE_ROWS_CTES,
    BASE_FEATURES,
    NUMERIC_COLUMNS,
    REFERENCE_CURRENT_CTES,
    finite_or_null,
    unpivot_sql,
    build_query,
)

_CORE_COLUMNS = ("horodate", "jour_de_la_semaine", "valeur", *BASE_FEATURES)
_CORE_CELLS_CTE = f"""core_cells AS (
    SELECT entity_id, horodate, jour_de_la_semaine, {", ".join(f"{finite_or_null(name)} AS {name}" for name in _CORE_COLUMNS[2:])}
    FROM train_history)"""

QUALITY_CHECK = build_query(
    _CORE_CELLS_CTE,
    f"""SELECT entity_id, count(*) AS n_rows,
           (8 * n_rows - {" - ".join(f"count({name})" for name in _CORE_COLUMNS)}) / (8 * n_rows) AS missing_ratio,
           (n_rows - count(DISTINCT ({", ".join(_CORE_COLUMNS)}))) / n_rows AS duplicate_ratio,
           missing_ratio < 0.1 AS missing_ok, duplicate_ratio < 0.05 AS duplicates_ok,
           missing_ok AND duplicates_ok AS is_valid
    FROM core_cells GROUP BY entity_id""",
)

VALIDATE_FEATURES = build_query(
    _CORE_CELLS_CTE,
    f"""counts AS (
        SELECT entity_id, count(*) AS n_rows, [{", ".join(f"count(*) - count({name})" for name in _CORE_COLUMNS)}] AS missing
        FROM core_cells GROUP BY entity_id)""",
    f"""findings AS (
        SELECT entity_id, column_name, n_missing, 100 * n_missing / n_rows AS missing_pct,
               CASE WHEN missing_pct > 5 OR column_name = 'valeur' AND n_missing > 0 THEN 'error'
                    WHEN n_missing > 0 THEN 'warning' ELSE 'ok' END AS severity
        FROM (SELECT entity_id, n_rows, unnest({list(_CORE_COLUMNS)}) AS column_name, unnest(missing) AS n_missing
               FROM counts))""",
    "SELECT *, bool_and(severity <> 'error') OVER (PARTITION BY entity_id) AS meter_valid FROM findings",
)

TARGET_CARDINALITY = build_query(
    COMPLETE_ROWS_CTES,
    """SELECT entity_id, count(*) AS n_rows, count(DISTINCT valeur) AS n_distinct,
           CASE WHEN n_distinct < 20 THEN 'classification' ELSE 'regression' END AS problem_type
    FROM complete GROUP BY entity_id""",
)

VALIDATION_REPORT = build_query(
    REFERENCE_CURRENT_CTES,
    f"""SELECT CASE WHEN is_current THEN 'current' ELSE 'reference' END AS side, feature AS column_name,
           count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
           quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM ({unpivot_sql("sides", "is_current", NUMERIC_COLUMNS)}) GROUP BY 1, 2""",
)

COLUMN_PROFILE = build_query(
    REFERENCE_CURRENT_CTES,
    f"""profiles AS (
        SELECT entity_id, feature, is_current, avg(x) AS mean, stddev_samp(x) AS std,
               100 * (count(*) - count(x)) / count(*) AS missing_pct
        FROM ({unpivot_sql("sides", "entity_id, is_current", NUMERIC_COLUMNS)}) GROUP BY 1, 2, 3)""",
    """SELECT entity_id, feature AS column_name, r.mean AS ref_mean, r.std AS ref_std, r.missing_pct AS ref_missing_pct,
           c.mean AS cur_mean, c.std AS cur_std, c.missing_pct AS cur_missing_pct,
           coalesce((r.std > 1e-6 OR c.std > 1e-6) AND r.missing_pct < 50
                  AND c.missing_pct < 50, false) AS is_informative
    FROM profiles r JOIN profiles c USING (entity_id, feature) WHERE c.is_current AND NOT r.is_current""",
)
