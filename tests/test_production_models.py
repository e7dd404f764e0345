"""Tests for model promotion to production via minimum-improvement thresholds and retraining rules."""

import json
import math
from dataclasses import replace

import pytest

from metercast.domains import CONSUMPTION
from metercast.ml.selection import best_estimator
from metercast.operators.accuracy import regression_metrics
from metercast.operators.frames import drop_incomplete_rows
from metercast.queries.forecasting_sql import FORECAST_AND_STORE
from metercast.queries.preparation_sql import (
    PREPARE_FIRST_SNAPSHOT,
    PREPARE_SOLAR_SNAPSHOT,
)
from tests.comparison import values


def test_best_estimator_selects_hyperparameters_with_best_validation_score(tables):
    search_space = {"linear": [{"regParam": 50.0}, {"regParam": 0.0001}]}
    assert (
        best_estimator(
            drop_incomplete_rows(tables["train_history"]), CONSUMPTION, search_space
        ).getRegParam()
        == 0.0001
    )
