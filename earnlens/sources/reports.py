"""Reports that a job writes alongside its table for manual review."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earnlens.session import run_concurrently
from earnlens.sources.files import Folder, publishing

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Reports:
    """Parquet reports in `<root>/<run time>/<name>`, for `run_time` or else the latest run."""

    spark: SparkSession
    root: str
    run_time: datetime | None = None

    def of_run(self, run_time: datetime) -> Reports:
        return replace(self, run_time=run_time)

    def run_times(self) -> list[datetime]:
        """Return the timestamps of runs that have reports, oldest first."""
        names = Folder(self.spark, self.root).names()
        return [datetime.fromisoformat(name) for name in names if name[0].isdigit()]

    def publish(self, reports: dict[str, DataFrame]) -> Reports:
        """Overwrite the reports for `run_time` (default: now) and return that run's store."""
        run_store = self.of_run(self.run_time or datetime.now(timezone.utc))
        with publishing(self.spark, run_store._folder(), "reports") as staging_path:
            writes = (
                partial(df.write.parquet, f"{staging_path}/{name}")
                for name, df in reports.items()
            )
            run_concurrently(self.spark, *writes)
        return run_store

    def path(self, name: str) -> str:
        return f"{self._folder()}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def warn_of(self, name: str, description: str, count: int | None = None) -> None:
        """Log a warning with a non-empty report's path and row `count`, computed if not given."""
        if count := self.read(name).count() if count is None else count:
            log.warning("%d %s; see %s", count, description, self.path(name))

    def _folder(self) -> str:
        run_time = self.run_time or max(self.run_times(), default=None)
        if run_time is None:
            raise FileNotFoundError(f"there are no reports under {self.root}")
        return f"{self.root}/{run_time.astimezone(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
