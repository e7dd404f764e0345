"""SQL definitions of the prediction store queries."""

from metercast.queries.shared_sql import (
    NOW,
    finite_or_null,
    latest_writes_cte,
    build_query,
)

_RECENCY_RANK = "row_number() OVER (ORDER BY target_timestamp DESC, prediction_id DESC)"
_LISTING_COLUMNS = "target_timestamp, prediction, model_version, entity_id, run_id"
_RANKED_PREDICTIONS = f"SELECT prediction_id, {_RECENCY_RANK} AS sort_position, {_LISTING_COLUMNS}, actual_value FROM prediction_store"
_IS_OUTLIER = (
    "coalesce(prediction < 0 OR prediction > 10000 OR isnan(prediction), false)"
)
_PURGE_FILTERS = {
    "date_range": "target_timestamp BETWEEN TIMESTAMP '2024-04-20' AND TIMESTAMP '2024-04-22'",
    "model_version": "model_version = '2'",
    "run_id": "run_id = (SELECT arg_min(run_id, prediction_id) FROM prediction_store WHERE run_id IS NOT NULL)",
    "null_actuals": "actual_value IS NULL",
    "outliers": _IS_OUTLIER,
    "prediction_ids": "prediction_id IN (SELECT prediction_id FROM store_writes WHERE write_kind = 'delete')",
}

PREDICTIONS_BY_DATE = f"{_RANKED_PREDICTIONS} WHERE target_timestamp BETWEEN TIMESTAMP '2024-04-29' AND TIMESTAMP '2024-05-06'"

PREVIOUS_DAY_PREDICTIONS = (
    f"{_RANKED_PREDICTIONS} WHERE target_timestamp::DATE = DATE '2024-05-06'"
)

RECENT_PREDICTIONS = f"""
    SELECT prediction_id, ({_RECENCY_RANK})::INT AS recency_rank, {_LISTING_COLUMNS}, created_at
    FROM prediction_store QUALIFY recency_rank <= 100"""

PREDICTIONS_WITH_ACTUALS = """
    SELECT entity_id, target_timestamp,
           (row_number() OVER (PARTITION BY entity_id ORDER BY target_timestamp DESC))::INT AS recency_rank,
           prediction, actual_value
    FROM prediction_store WHERE actual_value IS NOT NULL"""

RECENT_FOR_DRIFT = f"{PREDICTIONS_WITH_ACTUALS} QUALIFY recency_rank <= 100"

PREDICTIONS_MISSING_ACTUALS = """
    SELECT prediction_id, entity_id, target_timestamp, prediction, model_version,
           (DATE '2024-05-07' - target_timestamp::DATE)::INT AS days_waiting
    FROM prediction_store
    WHERE target_timestamp < TIMESTAMP '2024-05-07' AND actual_value IS NULL AND prediction IS NOT NULL"""

_SUMMARY = f"""count(*) AS n_rows, count(x) AS n_predictions, count({finite_or_null("actual_value")}) AS n_actuals,
           min(target_timestamp) AS first_target, max(target_timestamp) AS last_target, min(x) AS min_prediction,
           max(x) AS max_prediction, avg(x) AS mean_prediction, stddev_samp(x) AS std_prediction
    FROM (SELECT *, {finite_or_null("prediction")} AS x FROM prediction_store)"""

PREDICTION_SUMMARY = f"SELECT entity_id, {_SUMMARY} GROUP BY entity_id"

PREDICTION_STATS = f"SELECT {_SUMMARY}"

OUTLIER_PREDICTIONS = f"SELECT * FROM prediction_store WHERE {_IS_OUTLIER}"

GAP_CHECK = """
    SELECT entity_id, step_seconds, count(*) AS n_steps, min(target_timestamp) AS first_at
    FROM (SELECT *, date_sub('second', target_timestamp, lead(target_timestamp) OVER own) AS step_seconds
          FROM prediction_store WHERE prediction IS NOT NULL
          WINDOW own AS (PARTITION BY entity_id ORDER BY target_timestamp))
    WHERE step_seconds <> 1800 GROUP BY 1, 2"""

UPDATE_ACTUALS = build_query(
    """latest AS (
        SELECT prediction_id, new_value, write_id FROM store_writes WHERE write_kind = 'actual_by_id'
        QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY write_id DESC) = 1)""",
    """SELECT prediction_id, entity_id, target_timestamp, prediction,
           CASE WHEN write_id IS NULL THEN actual_value ELSE new_value END AS actual_value,
           write_id IS NOT NULL AS was_updated
    FROM prediction_store LEFT JOIN latest USING (prediction_id)""",
)

# Treat each existing row as two initial writes (prediction and actual). Discard writes that precede a row's deletion.
REPLAY_STORE_WRITES = build_query(
    """deletions AS (
        SELECT s.entity_id, s.target_timestamp, min(write_id) AS deleted_at
        FROM prediction_store s JOIN store_writes USING (prediction_id) WHERE write_kind = 'delete' GROUP BY 1, 2)""",
    """effects AS (
        SELECT entity_id, target_timestamp, NULL::BIGINT AS write_id, prediction_id AS kept_id,
               unnest(['prediction', 'actual']) AS kind, unnest([prediction, actual_value]) AS x, model_version, run_id
        FROM prediction_store
        UNION ALL
        SELECT entity_id, target_timestamp, write_id, NULL, write_kind, new_value, model_version, run_id
        FROM store_writes
        WHERE entity_id IS NOT NULL AND target_timestamp IS NOT NULL
              AND (write_kind = 'actual' OR write_kind = 'prediction' AND new_value IS NOT NULL)
        UNION ALL
        SELECT s.entity_id, s.target_timestamp, write_id, NULL, 'actual', new_value, NULL, NULL
        FROM (FROM prediction_store ANTI JOIN deletions USING (entity_id, target_timestamp)) s
        JOIN store_writes USING (prediction_id) WHERE write_kind = 'actual_by_id')""",
    """SELECT entity_id, target_timestamp, max(kept_id) AS kept_id,
           last(x ORDER BY write_id NULLS FIRST) FILTER (kind = 'prediction') AS prediction,
           last(model_version ORDER BY write_id NULLS FIRST) FILTER (kind = 'prediction') AS model_version,
           last(run_id ORDER BY write_id NULLS FIRST) FILTER (kind = 'prediction') AS run_id,
           last(x ORDER BY write_id NULLS FIRST) FILTER (kind = 'actual') AS actual_value
    FROM effects LEFT JOIN deletions USING (entity_id, target_timestamp)
    WHERE deleted_at IS NULL OR write_id > deleted_at GROUP BY 1, 2""",
)

PURGE_PREDICTIONS = f"""
    SELECT entity_id, count(*) AS n_before, count(*) FILTER ({_IS_OUTLIER}) AS n_deleted,
           n_before - n_deleted AS n_after
    FROM prediction_store GROUP BY entity_id"""

PURGE_DRY_RUN = " UNION ALL ".join(
    f"""SELECT '{name}' AS filter_name, count(*) FILTER (is_match) AS n_matched, count(*) - n_matched AS n_left,
           min(target_timestamp) FILTER (is_match) AS first_target,
                  max(target_timestamp) FILTER (is_match) AS last_target
    FROM (SELECT target_timestamp, {condition} AS is_match FROM prediction_store)"""
    for name, condition in _PURGE_FILTERS.items()
)


def _store_after_upsert(write_kind: str, assignments: dict[str, str]) -> str:
    """Build the query for the store after an upsert. Inserted rows have a null ID because any unused ID is valid."""
    prediction, model_version, run_id, actual_value = (
        f"CASE WHEN write_id IS NULL THEN s.{name} ELSE {assignments.get(name, f's.{name}')} END AS {name}"
        for name in ("prediction", "model_version", "run_id", "actual_value")
    )
    return build_query(
        latest_writes_cte(write_kind),
        f"""SELECT entity_id, target_timestamp, s.prediction_id, {prediction}, {model_version}, {run_id},
               CASE WHEN s.prediction_id IS NULL THEN {NOW} ELSE created_at END AS created_at, {actual_value},
               CASE WHEN s.prediction_id IS NULL THEN 'inserted' WHEN write_id IS NULL THEN 'unchanged'
                    ELSE 'updated' END AS outcome
        FROM prediction_store s FULL JOIN last_{write_kind} w USING (entity_id, target_timestamp)""",
    )


UPSERTED_PREDICTIONS_WITHOUT_NEW_IDS = _store_after_upsert(
    "prediction",
    {
        "prediction": "new_value",
        "model_version": "w.model_version",
        "run_id": "w.run_id",
    },
)

UPSERTED_ACTUALS_WITHOUT_NEW_IDS = _store_after_upsert(
    "actual", {"actual_value": "new_value"}
)

SORTED_PREDICTIONS_VIEW = (
    "SELECT * FROM prediction_store ORDER BY target_timestamp DESC, prediction_id DESC"
)
