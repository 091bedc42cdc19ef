"""The valuation table: validated writes, reads by ticker and date, and job reports."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnlens.errors import ConstraintError, InvalidFolderError
from earnlens.operators import constraints
from earnlens.operators.selection import latest_n_rows
from earnlens.session import materialize
from earnlens.sources.keyed_table import KeyedTable
from earnlens.sources.layout import Filing, TableLayout
from earnlens.sources.reports import Reports
from earnlens.sources.schemas import VALUATION_KEY, VALUATION_SCHEMA
from earnlens.sources.sql_names import publish_views


class ValuationTable(KeyedTable):
    """A table with one row per ticker and date. Only `load` and `upsert` validate their input."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        filing: Filing = Filing(),
        expire: bool = False,
    ):
        layout = TableLayout(VALUATION_SCHEMA, VALUATION_KEY, filing=filing)
        super().__init__(spark, path, layout, expire)

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> ValuationTable:
        """Open the table at `path`. Fails if missing, so a mistyped path does not read as empty."""
        table = cls(spark, path)
        if not table.marker().number:
            raise InvalidFolderError(f"there is no valuation table at {table.path}")
        return table

    def read_range(
        self,
        tickers: str | Collection[str] | None = None,
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Read rows for the given tickers (default: all) from `first` through `last`, inclusive.

        Tickers match exactly. Only partitions that can contain matching rows are listed and read.
        """
        manifest, predicate = self.marker(), F.lit(True)
        spec = manifest.filing
        periods = range(
            spec.period(first or date.min), spec.period(last or date.max) + 1
        )
        buckets = range(spec.buckets)
        if tickers is not None:
            bucket_by_ticker = self._buckets_of(tickers, spec)
            buckets, predicate = set(bucket_by_ticker.values()), F.col("ticker").isin(
                list(bucket_by_ticker)
            )
        if first:
            predicate &= F.col("date") >= first
        if last:
            predicate &= F.col("date") <= last
        partitions = (
            p for p in manifest.editions if p.period in periods and p.bucket in buckets
        )
        return self._rows(manifest, partitions).filter(predicate)

    def read_newest(
        self, n: int, tickers: str | Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest `n` rows per ticker, or of the whole table if `tickers` is None.

        Periods are scanned newest first in batches that double in size, and a bucket is skipped
        once its tickers have enough rows. This handles gaps and delisted tickers of any age, while
        the cost for an active ticker is independent of the length of its history.
        """
        manifest = self.marker()
        if tickers is None:
            predicate = F.lit(True)
            group_col = F.lit("all")
            partition_by = ()
            buckets_by_group = {"all": range(manifest.filing.buckets)}
        else:
            bucket_by_ticker = self._buckets_of(tickers, manifest.filing)
            predicate = F.col("ticker").isin(list(bucket_by_ticker))
            group_col = F.col("ticker")
            partition_by = ["ticker"]
            buckets_by_group = {
                ticker: [bucket] for ticker, bucket in bucket_by_ticker.items()
            }

        partitions_to_read, row_counts = [], Counter()
        for periods in _iter_period_batches_newest_first(
            {p.period for p in manifest.editions}
        ):
            buckets = {
                bucket
                for group, group_buckets in buckets_by_group.items()
                if row_counts[group] < n
                for bucket in group_buckets
            }
            if partitions := [
                p
                for p in manifest.editions
                if p.period in periods and p.bucket in buckets
            ]:
                batch_counts = (
                    self._rows(manifest, partitions)
                    .filter(predicate)
                    .groupBy(group_col)
                    .count()
                    .collect()
                )
                row_counts.update(dict(batch_counts))
                partitions_to_read += partitions if batch_counts else []
        df = self._rows(manifest, partitions_to_read).filter(predicate)
        return latest_n_rows(df, n, partition_by).select(df.columns)

    def load(
        self, df: DataFrame, run_time: datetime | None = None, notes: dict | None = None
    ) -> None:
        """Validate and upsert `df`, replacing NaN with null and applying omitted columns' defaults.

        Any invalid row fails the whole load. All invalid rows are then written to the
        `refused_rows` report of the `load` job.
        """
        conformed_df = constraints.conform_to_schema(
            constraints.without_nan(df), run_time
        )
        flagged_df = constraints.flag_duplicate_keys(
            materialize(conformed_df), within=[]
        )
        invalid_df = flagged_df.filter(~constraints.is_storable())
        if not invalid_df.isEmpty():
            report_path = (
                self.reports("load")
                .publish({"refused_rows": invalid_df})
                .path("refused_rows")
            )
            raise ConstraintError(
                f"nothing was written to {self.path}; see the rows in {report_path}"
            )
        super().upsert(flagged_df.drop("broken_rules"), notes)

    def upsert(self, df: DataFrame, notes: dict | None = None) -> None:
        """Delegate to `load` so that upserts cannot bypass validation."""
        self.load(df, notes=notes)

    def reports(self, job: str) -> Reports:
        """Return the store for reports about `job`'s writes to this table."""
        return Reports(self.spark, f"{self.path}/reports/{job}")

    def _buckets_of(
        self, tickers: str | Collection[str], filing: Filing
    ) -> dict[str, int]:
        tickers = [tickers] if isinstance(tickers, str) else list(tickers)
        buckets_expr = (
            f"transform(CAST(:tickers AS array<string>), t -> {filing.bucket_sql('t')})"
        )
        buckets_df = self.spark.sql(
            f"SELECT {buckets_expr} FROM VALUES (0)", {"tickers": tickers}
        )
        return dict(zip(tickers, buckets_df.first()[0]))


def read_valuations(
    spark: SparkSession,
    path: str,
    tickers: str | Collection[str] | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Read the table at `path` with `ValuationTable.read_range`. Fails if it does not exist."""
    return ValuationTable.existing(spark, path).read_range(tickers, first, last)


def create_valuation_table(
    spark: SparkSession, name: str, path: str, filing: Filing = Filing()
) -> ValuationTable:
    """Create the table at `path` and expose it to SQL users with `publish_views`. Idempotent."""
    table = ValuationTable(spark, path, filing)
    publish_views(table, name)
    return table


def _iter_period_batches_newest_first(periods: Collection[int]) -> Iterator[set[int]]:
    """Yield periods newest first, in batches of doubling size (1, 2, 4, ...)."""
    newest_first = sorted(periods, reverse=True)
    for step in range(len(periods).bit_length()):
        yield set(newest_first[2**step - 1 : 2 ** (step + 1) - 1])
