"""Default run timestamp and cutoffs for the built-in queries."""

from datetime import datetime

from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace

NOW = datetime(2024, 5, 7, 3, 0)
# These cutoffs split the training table and the prediction store into reference (earlier) and current (later) data.
HISTORY_CUTOFF = datetime(2024, 4, 1)
STORE_CUTOFF = datetime(2024, 4, 24)


def create_scratch_workspace(tables: Tables) -> Workspace:
    """Create a scratch workspace with its prediction store and model registry seeded from the input tables."""
    return Workspace(tables.spark).started_from(tables)
