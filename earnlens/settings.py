"""Run configuration and P/E source labels."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

# The flagship index, used as the ticker for rows written without a ticker column.
DEFAULT_TICKER = "^VELMOR"

# Values of pe_source assigned by the library. Seed files supply their own labels.
SEED = "seed"
LIVE = "live"
SCALED = "scaled"
ACTUAL = "actual"
UNAVAILABLE = "unavailable"


@dataclass(frozen=True)
class Run:
    """Configuration for a job run: run time, lookback window in years and ticker filter.

    The time is passed in rather than read from the system clock so that runs are reproducible.
    A naive datetime is treated as UTC. `tickers=None` selects all tickers.
    """

    time: datetime
    years: int = 20
    tickers: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.years < 1:
            raise ValueError(f"years must be at least 1, got {self.years}")
        aware_time = (
            self.time if self.time.tzinfo else self.time.replace(tzinfo=timezone.utc)
        )
        object.__setattr__(self, "time", aware_time.astimezone(timezone.utc))

    @classmethod
    def now(cls) -> Run:
        """Create a run configuration for the current time and all tickers."""
        return cls(datetime.now(timezone.utc))

    @property
    def day(self) -> date:
        """The run date in UTC."""
        return self.time.date()

    @property
    def month(self) -> date:
        """First day of the run month, to which the live ratio is assigned."""
        return self.day.replace(day=1)

    @property
    def first_month(self) -> date:
        """First day of the earliest month that starts within `years` of the run date."""
        month_index = (
            (self.day.year - self.years) * 12 + self.day.month - (self.day.day == 1)
        )
        return date(month_index // 12, month_index % 12 + 1, 1)

    def years_before(self, years: int) -> date:
        """Return the run date minus `years`, clamping February 29 to the 28th in non-leap years."""
        year = self.day.year - years
        month = self.day.month
        return date(year, month, min(self.day.day, monthrange(year, month)[1]))

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the run's tickers."""
        return df if self.tickers is None else df.filter(df.ticker.isin(*self.tickers))


# Named queries are evaluated as of this run unless the caller passes another.
DEFAULT_RUN = Run(datetime(2025, 6, 16, 6, tzinfo=timezone.utc))
