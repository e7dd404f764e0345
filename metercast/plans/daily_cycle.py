"""Orchestration of the daily pipeline.

    ingestion -> preparation -> monitoring -> training
    inference

Inference is independent of the other stages and runs concurrently with them once ingestion stops writing to the store.

The first run compares the store's actual values with the existing training table. Subsequent runs read
only unarchived files and compare each meter's new rows with its most recent training data.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from metercast.domains import CONSUMPTION, Domain
from metercast.functions.times import timestamp_literal
from metercast.functions.values import finite_or_null
from metercast.operators.by_day import join_by_day
from metercast.operators.columns import with_standard_names
from metercast.operators.drift_verdicts import DEFAULT_LIMITS, DriftLimits
from metercast.operators.features import meter_sites
from metercast.operators.frames import drop_incomplete_rows, create_empty_df
from metercast.operators.joins import join_for_reuse, join_lookup
from metercast.operators.retraining import retrain_decisions
from metercast.plans.inference import forecast_and_store
from metercast.plans.ingestion import get_drop_table_inbox, ingest_daily_actuals
from metercast.plans.monitoring import monitor_drift
from metercast.plans.preparation import prepare_incremental_snapshot
from metercast.plans.training import train_and_register
from metercast.schemas import METER_KEY
from metercast.session import run_concurrently
from metercast.sources.commits import CommitLog
from metercast.sources.scratch import short_lived_tables, materialize_as_parquet
from metercast.sources.snapshots import Snapshot
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace

logger = logging.getLogger(__name__)

STAGES = ("start", "ingestion", "preparation", "monitoring", "training", "inference")
MAX_ATTEMPTS = 2
# Between consecutive daily runs, a meter has only one day of new rows to test for drift.
NEXT_DAY_LIMITS = DriftLimits(min_current_rows=48)
DRIFT_RESULT_SCHEMA = """
    entity_id string, n_reference bigint, n_current bigint, mean_psi double, data_drift boolean,
    concept_drift boolean, overall_drift boolean"""


class CycleError(RuntimeError):
    """Raised when some stages did not finish. Rerun the cycle with the same timestamp to resume it."""


class DailyCycle:
    """Daily pipeline run for one domain at `now`. A `replay` of a past day skips files that arrived later.

    Each stage's status and result are recorded under the run timestamp, and completed stages are skipped
    on rerun. A crash can also occur between a stage's write and its status record, so every commit is tagged
    with the run timestamp too. A stage that finds its own commit skips the write, making retries idempotent.
    """

    def __init__(
        self,
        workspace: Workspace,
        tables: Tables,
        now: datetime,
        domain: Domain = CONSUMPTION,
        replay: bool = False,
    ):
        self.workspace = workspace
        self.tables = tables
        self.now = now
        self.domain = domain
        self.replay = replay
        self.key = f"{domain.name}-{now:%Y%m%dT%H%M%S}"
        self.catalog = workspace.snapshots(domain.name)
        self.inbox = get_drop_table_inbox(workspace, tables)
        self.meters = meter_sites(tables["meters"], domain).select("entity_id")

    def run(self) -> DataFrame:
        """Run all unfinished stages and return one summary row per meter."""
        self._stage("start", self.start)
        self._stage("ingestion", self.ingest, needs="start")

        def run_training_branch() -> None:
            self._stage("preparation", self.prepare, needs="ingestion")
            self._stage("monitoring", self.monitor, needs="preparation")
            self._stage("training", self.train, needs="monitoring")

        run_concurrently(
            self.workspace.spark,
            run_training_branch,
            lambda: self._stage("inference", self.infer, needs="start"),
        )
        unfinished = {
            stage: self._record(stage)
            for stage, status in self.statuses().items()
            if status != "done"
        }
        if unfinished:
            raise CycleError(f"The cycle of {self.now} did not finish: {unfinished}")
        return self.summary()

    def statuses(self) -> dict[str, str | None]:
        """Return each stage's status: 'done', 'failed', 'skipped', or None if it was not reached."""
        return {stage: self._record(stage).get("status") for stage in STAGES}

    def start(self) -> dict:
        """Pin the reference snapshot and table versions so later stages see the same state, even after a restart."""
        first_run_log = CommitLog(
            self.workspace.spark,
            self.workspace.folder("cycles", f"{self.domain.name}-first"),
        )
        if not first_run_log.last_number():
            reference = self.catalog.latest()
            first_run_log.write(
                1, {"first_key": self.key, "reference": reference and asdict(reference)}
            )
        registry_version = self.workspace.registry.version()
        archive_version = self.inbox.archived.version()
        return {
            **first_run_log.read(1),
            "registry": registry_version.number,
            "archive": archive_version.number,
        }

    def ingest(self) -> dict:
        files = self.inbox.pending(self._record("start")["archive"])
        if self.replay:
            files = files.filter(col("arrived_at") <= timestamp_literal(self.now))
        ingest_daily_actuals(self.workspace, files, self.now, self.inbox, self.key)
        store_version = self.workspace.store.version().number
        return {
            "store": store_version,
            "report": self._report("file_counts", _count_per_meter(files, "n_files")),
        }

    def prepare(self) -> dict:
        store_version = self._record("ingestion")["store"]
        snapshot = prepare_incremental_snapshot(
            self.workspace, self.tables, self.now.date(), self.domain, store_version
        )
        return {
            "snapshot": None if snapshot.isEmpty() else asdict(self.catalog.latest())
        }

    def monitor(self) -> dict:
        model_versions = self.workspace.registry.version(
            self._record("start")["registry"]
        ).read()
        drift_results = self._drift_verdicts(model_versions)
        drift_flags = drift_results.select(
            "entity_id", col("overall_drift").alias("drift_detected")
        )
        decisions = retrain_decisions(
            self.meters, model_versions, drift_flags, self.now
        )
        return {
            "report": self._report(
                "retrain_decisions", decisions.join(drift_results, "entity_id", "left")
            )
        }

    def train(self) -> dict:
        snapshot = self._snapshot("preparation", "snapshot")
        is_committed = self.workspace.registry.version().includes(
            f"{self.domain.name}_training", self.key
        )
        if snapshot is not None and not is_committed:
            to_retrain = (
                self._read_report("monitoring").filter("retrain").select("entity_id")
            )
            df = join_for_reuse(snapshot, to_retrain, METER_KEY, "semi")
            path = self._record("preparation")["snapshot"]["path"]
            train_and_register(
                self.workspace,
                df,
                self.now,
                domain=self.domain,
                snapshot_path=path,
                run_key=self.key,
            )
        return {}

    def infer(self) -> dict:
        pinned_version = self._record("start")["registry"]
        forecasts = forecast_and_store(
            self.workspace,
            self.tables,
            self.now,
            domain=self.domain,
            registry_version=pinned_version,
            run_key=self.key,
        )
        return {
            "report": self._report(
                "forecast_counts", _count_per_meter(forecasts, "n_forecasts")
            )
        }

    def summary(self) -> DataFrame:
        return self.details().select(
            "entity_id",
            "n_actuals",
            "n_snapshot",
            "drift_detected",
            "retrain",
            "n_forecasts",
        )

    def details(self) -> DataFrame:
        """Return per-meter counts and results from each stage of the completed run."""
        store = self.workspace.store.version(self._record("ingestion")["store"]).read()
        snapshot = self._snapshot("preparation", "snapshot")
        readings = (
            create_empty_df(self.workspace.spark, "entity_id string, valeur double")
            if snapshot is None
            else snapshot
        )
        snapshot_aggs = count("*").alias("n_snapshot"), F.sum(
            finite_or_null(col("valeur"))
        ).alias("valeur_sum")
        metric_cols = [
            "n_files",
            "n_actuals",
            "n_snapshot",
            "valeur_sum",
            "n_reference",
            "n_current",
        ]
        return (
            self._read_report("monitoring")
            .join(self._read_report("ingestion"), "entity_id", "left")
            .join(
                _count_per_meter(
                    drop_incomplete_rows(store, ["actual_value"]), "n_actuals"
                ),
                "entity_id",
                "left",
            )
            .join(
                readings.groupBy("entity_id").agg(*snapshot_aggs), "entity_id", "left"
            )
            .join(self._read_report("inference"), "entity_id", "left")
            .select(
                "entity_id",
                *metric_cols,
                "mean_psi",
                "concept_drift",
                "drift_detected",
                "retrain",
                "n_forecasts",
            )
            .fillna(0, [*metric_cols, "n_forecasts"])
        )

    def _drift_verdicts(self, model_versions: DataFrame) -> DataFrame:
        is_first_run = self._record("start")["first_key"] == self.key
        reference = (
            self._snapshot("start", "reference")
            if is_first_run
            else self._last_trained_on(model_versions)
        )
        snapshot = self._snapshot("preparation", "snapshot")
        if reference is None or snapshot is None:
            return create_empty_df(self.workspace.spark, DRIFT_RESULT_SCHEMA)
        if is_first_run:
            current = snapshot.filter(col("origin") == "new")
            limits = DEFAULT_LIMITS
        else:
            current = materialize_as_parquet(
                join_by_day(snapshot, reference, [*METER_KEY, "horodate"], "anti")
            )
            limits = NEXT_DAY_LIMITS
        return monitor_drift(
            self.workspace, reference, current, self.now, limits, self.domain, self.key
        )

    def _last_trained_on(self, model_versions: DataFrame) -> DataFrame | None:
        """Return each meter's rows from its last training snapshot, falling back to the first run's reference.

        At most one snapshot is read per day, and only for the days since a meter was last trained.
        """
        paths = model_versions.select(
            "entity_id", "version_no", col("run_params")["snapshot"].alias("path")
        ).dropna()
        domain_paths = paths.join(self.meters, "entity_id", "semi")
        latest = materialize_as_parquet(
            domain_paths.groupBy("entity_id").agg(
                max_by("path", "version_no").alias("path")
            )
        )
        dfs = [
            join_lookup(
                self.workspace.spark.read.parquet(path),
                latest.filter(col("path") == path),
                METER_KEY,
                "semi",
            )
            for (path,) in latest.select("path").distinct().collect()
        ]
        if (initial_reference := self._snapshot("start", "reference")) is not None:
            dfs.append(
                join_lookup(
                    with_standard_names(initial_reference), latest, METER_KEY, "anti"
                )
            )
        return (
            reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
            if dfs
            else None
        )

    def _stage(
        self, stage: str, stage_fn: Callable[[], dict], needs: str | None = None
    ) -> None:
        if self._record(stage).get("status") == "done":
            return
        log = self._log(stage)
        if needs and self._record(needs).get("status") != "done":
            log.write(log.last_number() + 1, {"status": "skipped", "needs": needs})
            return
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                with short_lived_tables(self.workspace.spark):
                    record = {"status": "done", **stage_fn()}
            except Exception as error:
                logger.exception(
                    "Stage %s failed in attempt %d of %d", stage, attempt, MAX_ATTEMPTS
                )
                record = {"status": "failed", "error": str(error)}
            log.write(log.last_number() + 1, record)
            if record["status"] == "done":
                return

    def _log(self, stage: str) -> CommitLog:
        return CommitLog(
            self.workspace.spark, f"{self.workspace.folder('cycles', self.key)}/{stage}"
        )

    def _record(self, stage: str) -> dict:
        log = self._log(stage)
        return log.read(log.last_number())

    def _snapshot(self, stage: str, field: str) -> DataFrame | None:
        metadata = self._record(stage)[field]
        return self.catalog.read(Snapshot(**metadata)) if metadata else None

    def _report(self, name: str, df: DataFrame) -> str:
        path = self.workspace.new_folder("reports", name)
        df.write.parquet(path)
        return path

    def _read_report(self, stage: str) -> DataFrame:
        return self.workspace.spark.read.parquet(self._record(stage)["report"])


def _count_per_meter(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("entity_id").agg(count("*").alias(count_col))
