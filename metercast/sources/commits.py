"""A commit log of versioned pointer files that atomically publish a set of Parquet directories."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from metercast.sources import filesystem


class ConcurrentChangeError(RuntimeError):
    """Raised when another job commits first. No changes were applied, so the job is safe to retry."""


@dataclass(frozen=True)
class CommitLog:
    """A log of JSON commits with consecutive versions starting at 1. The latest version holds the current state.

    Conflict detection relies on an atomic create-if-absent. On file systems that do not support it,
    including most object stores, use a single writer at a time.
    """

    spark: SparkSession
    folder: str

    def last_number(self) -> int:
        """Return the latest version, or 0 if the log is empty. Uses binary search, as streams create many commits."""
        low, high = 0, 1
        while self._has(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low

    def read(self, version: int) -> dict:
        return filesystem.read_json(self.spark, self._path(version)) if version else {}

    def write(self, version: int, state: dict) -> None:
        try:
            filesystem.create_json(self.spark, self._path(version), state)
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"{self.folder} already has commit {version}"
            ) from error

    def _has(self, version: int) -> bool:
        return filesystem.exists(self.spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
