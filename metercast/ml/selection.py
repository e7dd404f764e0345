"""Model selection and hyperparameter tuning on holdout data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from metercast.domains import Domain
from metercast.ml.fleet_models import (
    N_TREES,
    FleetModel,
    MeterStatistics,
    fit_regressor,
    random_forest,
)
from metercast.ml.split import SEED, filter_by_split, with_random_split
from metercast.operators.accuracy import regression_metrics
from metercast.session import run_concurrently
from metercast.sources.scratch import materialize_as_parquet

SearchSpace = Mapping[str, Sequence[dict]]

VALIDATION_SHARE = 0.16
SEARCH_SPACE: SearchSpace = {
    "boosted_trees": [
        {"maxDepth": 3, "maxIter": 50, "stepSize": 0.2},
        {"maxDepth": 5, "maxIter": 30, "stepSize": 0.1},
    ],
    "random_forest": [
        {"max_depth": 5, "n_trees": N_TREES},
        {"max_depth": 7, "n_trees": N_TREES},
    ],
    "linear": [{"regParam": 0.0001}, {"regParam": 0.05}],
}


@dataclass(frozen=True)
class Candidate:
    """A model family and hyperparameter set fitted for one domain, with its holdout metrics."""

    energy_domain: str
    family: str
    settings: dict
    n_rows: int
    validation_rmse: float
    test_rmse: float
    test_r2: float
    model: FleetModel


def try_candidates(
    split: DataFrame, domain: Domain, space: SearchSpace = SEARCH_SPACE
) -> list[Candidate]:
    """Fit each candidate on the 'train' split with the domain's features, and evaluate it on the other splits."""
    train_df = filter_by_split(split, "train")
    meter_stats = MeterStatistics.fit(train_df, domain)
    examples_df = meter_stats.examples(train_df)
    features_df = meter_stats.with_features(split.filter(col("split_name") != "train"))
    holdout_df = materialize_as_parquet(
        features_df.select("split_name", "valeur", "scale", *meter_stats.features)
    )
    n_rows = meter_stats.n_rows + holdout_df.count()

    def fit_and_evaluate(family: str, params: dict) -> Candidate:
        pipeline = fit_regressor(
            examples_df,
            meter_stats.features,
            _build_estimator(family, params),
            meter_stats.n_rows,
        )
        model = FleetModel(meter_stats, pipeline)
        metrics_df = regression_metrics(
            model.predict_featured(holdout_df), ["split_name"], "valeur"
        )
        scores = {row.split_name: (row.rmse, row.r2) for row in metrics_df.collect()}
        (validation_rmse, _), test_scores = (
            scores.get(name, (math.inf, -math.inf)) for name in ("validation", "test")
        )
        return Candidate(
            domain.name, family, params, n_rows, validation_rmse, *test_scores, model
        )

    trials = (
        partial(fit_and_evaluate, family, params)
        for family, param_grid in space.items()
        for params in param_grid
    )
    return run_concurrently(split.sparkSession, *trials)


def select_best_candidates(
    candidates: list[Candidate], *group_fields: str
) -> list[Candidate]:
    """Return the candidate with the lowest validation RMSE in each group, breaking ties by family name."""
    best_by_group = {}
    for candidate in sorted(candidates, key=lambda c: (c.validation_rmse, c.family)):
        best_by_group.setdefault(
            tuple(getattr(candidate, field) for field in group_fields), candidate
        )
    return list(best_by_group.values())


def best_estimator(
    training: DataFrame, domain: Domain, space: SearchSpace = SEARCH_SPACE
) -> Estimator:
    """Return the estimator that scores best on a validation split of `training`, ready to refit on the full set."""
    (best_candidate,) = select_best_candidates(
        try_candidates(
            with_random_split(training, 0, VALIDATION_SHARE, SEED + 1), domain, space
        )
    )
    return _build_estimator(best_candidate.family, best_candidate.settings)


def _build_estimator(family: str, params: dict) -> Estimator:
    if family == "linear":
        return LinearRegression(**params)
    if family == "random_forest":
        return random_forest(**params)
    return GBTRegressor(maxBins=64, seed=SEED, **params)
