"""Jobs that train every meter's model and manage its versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from metercast.domains import CONSUMPTION, Domain
from metercast.ml.fleet_models import FleetModel, random_forest
from metercast.ml.meter_models import DEFAULT_FAMILY, FAMILIES, fit_hourly_models
from metercast.ml.selection import best_estimator
from metercast.ml.split import (
    SEED,
    TEST_SHARE,
    filter_by_split,
    compute_split_cutoffs,
    with_exact_split,
)
from metercast.operators.columns import require_columns, with_standard_names
from metercast.operators.frames import (
    drop_incomplete_rows,
    with_columns_no_pushdown,
    is_complete,
)
from metercast.operators.joins import join_lookup
from metercast.operators.model_drift import (
    ERROR_METRICS,
    compare_train_and_test,
    monitoring_metrics,
)
from metercast.operators.promotion import (
    METRIC_PRIORITY,
    contender,
    promotion_decision,
    promotion_decisions,
)
from metercast.operators.quality import quality_check
from metercast.operators.scoring import (
    PROD,
    compile_models,
    latest_metric_value,
    with_prediction,
)
from metercast.schemas import METER_KEY
from metercast.session import run_concurrently
from metercast.sources.registry import build_registry_rows, build_metric_entries
from metercast.sources.scratch import checkpoint_rows, materialize_as_parquet
from metercast.sources.snapshots import TRAINED, date_range_agg
from metercast.sources.workspace import Workspace

# At least one training row and one test row are required.
MIN_COMPLETE_ROWS = 2
# Families that fit a single model for all meters in a run: a random forest, or the best estimator from a search.
SHARED_FAMILIES = {
    "forest": lambda train_df, domain: random_forest(),
    "auto": best_estimator,
}
ALL_FAMILIES = (*FAMILIES, *SHARED_FAMILIES)


def train_and_register(
    workspace: Workspace,
    snapshot_df: DataFrame,
    now: datetime,
    family: str = DEFAULT_FAMILY,
    domain: Domain = CONSUMPTION,
    metric_priority: Sequence[str] = METRIC_PRIORITY,
    min_improvement: float = 0.0,
    snapshot_path: str | None = None,
    run_key: str | None = None,
) -> DataFrame:
    """Train and register a model for each meter that passes quality checks, promoting it if it outperforms production.

    Promotion requires a gain of `min_improvement` percent on the first metric in `metric_priority` that the
    new version logs. Returns one row per meter in the snapshot. Check results are written to the
    `training_data_quality` report, and the rows used are published with their train/test split as the domain's
    trained snapshot. Each version logs `snapshot_path`, and the registry records `run_key` so that a caller
    can check after an interruption whether the versions were committed.
    """
    if family not in ALL_FAMILIES:
        raise ValueError(
            f"Unknown model family {family!r}; choose from {list(ALL_FAMILIES)}"
        )
    df = with_standard_names(snapshot_df)
    require_columns(df.columns, ["entity_id", *domain.training_columns])
    complete_df = drop_incomplete_rows(df, domain.training_columns)
    # Only evaluated when a per-meter table is too large to broadcast, and then scans a single column.
    row_counts = df.groupBy("entity_id").agg(count("*").alias("n_rows"))
    quality_df, cutoffs = run_concurrently(
        workspace.spark,
        lambda: workspace.report(
            "training_data_quality", _check_training_eligibility(df, domain)
        ),
        lambda: materialize_as_parquet(
            compute_split_cutoffs(complete_df, sizes=row_counts)
        ),
    )

    catalog = workspace.snapshots(domain.name)
    registry = workspace.registry.version()
    eligible_meters = quality_df.filter(col("status") == "trained")
    split_df = with_exact_split(
        complete_df,
        cutoffs.join(eligible_meters, "entity_id", "semi"),
        sizes=quality_df,
    )
    date_range = eligible_meters.agg(date_range_agg("first_at", "last_at")).first()[0]
    trained_snapshot = catalog.write(split_df, date_range) if date_range else None
    if trained_snapshot and family in SHARED_FAMILIES:
        evaluated_df, hyperparameters = _fit_and_test_shared(
            workspace, catalog.read(trained_snapshot), family, domain
        )
    else:
        evaluated_df, hyperparameters = _fit_and_test_hourly(
            catalog.read(trained_snapshot) if trained_snapshot else split_df,
            family,
            domain,
            quality_df,
        )
    new_versions = materialize_as_parquet(
        _compare_with_production(
            evaluated_df, registry.read(), metric_priority, min_improvement
        )
    )
    if trained_snapshot:
        catalog.archive(TRAINED)
        catalog.activate(trained_snapshot, TRAINED)
        parameters = {
            "family": family,
            **hyperparameters,
            "test_share": TEST_SHARE,
            "seed": SEED,
            "snapshot": snapshot_path,
        }
        commit_metadata = {
            f"{domain.name}_training": run_key,
            "has_shared_models": family in SHARED_FAMILIES or None,
        }
        workspace.registry.register(
            registry,
            build_registry_rows(new_versions, now, parameters, trained_snapshot.path),
            **commit_metadata,
        )
    return quality_df.join(new_versions, "entity_id", "left").selectExpr(
        *("entity_id", "status", "ref_n AS n_train", "cur_n AS n_test"),
        *(f"cur_{name} AS {name}" for name in ("mae", "rmse", "r2")),
        *("new_version", "prod_mae", "promoted", "decision"),
    )


def promote_models(
    workspace: Workspace, min_improvements: Sequence[float] = (0,)
) -> DataFrame:
    """Evaluate each meter's latest version for promotion at every threshold in `min_improvements`.

    Only the first threshold's decisions are applied. The resulting aliases are written to the `model_aliases` report.
    """
    decisions = checkpoint_rows(
        promotion_decisions(workspace.registry.read(), min_improvements)
    )
    decisions_to_apply = decisions.filter(col("min_improvement") == min_improvements[0])
    workspace.registry.set_alias(
        decisions_to_apply.select("entity_id", col("prod_after").alias("version_no"))
    )
    workspace.report("model_aliases", workspace.registry.aliases())
    return decisions


def _check_training_eligibility(df: DataFrame, domain: Domain) -> DataFrame:
    """Return each meter's quality check results, the time range of its complete rows, and the resulting `status`."""
    complete_row_ts = when(is_complete(df, domain.training_columns), col("horodate"))
    quality_df = quality_check(
        df,
        METER_KEY,
        domain.training_columns,
        first_at=F.min(complete_row_ts),
        last_at=F.max(complete_row_ts),
    )
    status = when(~col("is_valid"), "invalid").when(
        col("n_complete") < MIN_COMPLETE_ROWS, "no_data"
    )
    return quality_df.withColumn("status", status.otherwise("trained"))


def _fit_and_test_hourly(
    split_df: DataFrame, family_name: str, domain: Domain, row_counts: DataFrame
) -> tuple[DataFrame, dict]:
    """Fit one model per meter and return the models with their metrics, plus the hyperparameters.

    Centering and hour encoding are part of the fit, so they also use only training rows, avoiding data leakage.
    """
    family = FAMILIES.get(family_name, FAMILIES[DEFAULT_FAMILY])
    models = materialize_as_parquet(
        fit_hourly_models(
            filter_by_split(split_df, "train"), domain.numeric_features, family
        )
    )
    scored_df = with_prediction(
        join_lookup(
            split_df, compile_models(models, "entity_id"), METER_KEY, sizes=row_counts
        )
    )
    return models.join(_measures(scored_df), "entity_id"), {"ridge": family.ridge}


def _fit_and_test_shared(
    workspace: Workspace, split_df: DataFrame, family_name: str, domain: Domain
) -> tuple[DataFrame, dict]:
    """Fit and save one shared model and return per-meter metrics with the model path, plus the hyperparameters."""
    train_df = filter_by_split(split_df, "train")
    model_dir = workspace.new_folder("models", domain.model_name)
    estimator = SHARED_FAMILIES[family_name](train_df, domain)
    model = FleetModel.fit(train_df, domain, estimator)
    model.save(model_dir)
    param_values = {
        parameter.name: value
        for parameter, value in estimator.extractParamMap().items()
    }
    hyperparameters = {
        "estimator": type(estimator).__name__,
        **{key: param_values[key] for key in param_values if estimator.isSet(key)},
    }
    return (
        _measures(model.predict(split_df)).withColumn("model_path", lit(model_dir)),
        hyperparameters,
    )


def _measures(scored_df: DataFrame) -> DataFrame:
    """Compute per-meter metrics for the training split (`ref_`) and the test split (`cur_`)."""
    return compare_train_and_test(
        scored_df.withColumn("is_current", col("split_name") == "test"), METER_KEY
    )


def _compare_with_production(
    evaluated_df: DataFrame,
    model_versions: DataFrame,
    metric_priority: Sequence[str],
    min_improvement: float,
) -> DataFrame:
    prod_version_no = when(col("stage_alias") == PROD, col("version_no"))
    baseline_df = model_versions.groupBy("entity_id").agg(
        F.max("version_no").alias("last_version"),
        max_by(latest_metric_value("mae"), prod_version_no).alias("prod_mae"),
        max_by(contender(metric_priority), prod_version_no).alias("prod"),
    )
    candidates = with_columns_no_pushdown(
        evaluated_df.join(baseline_df, "entity_id", "left"),
        version_no=coalesce("last_version", lit(0)) + 1,
        run_metrics=build_metric_entries(
            {
                **{name: col(f"cur_{name}") for name in ERROR_METRICS},
                **monitoring_metrics(),
            }
        ),
    )
    decision = promotion_decision(
        col("new"), col("prod"), lit(min_improvement), metric_priority
    )
    decisions = with_columns_no_pushdown(
        candidates, new=contender(metric_priority)
    ).withColumn("decision", decision)
    return decisions.selectExpr(
        "*", "version_no AS new_version", "decision = 'promoted' AS promoted"
    )
