"""Load the inputs for a run. Prices are required; all other inputs are optional."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.errors import NoPricesError
from earnlens.operators import history, prices, quotes, valuations
from earnlens.operators.lookup import Lookup
from earnlens.session import materialize
from earnlens.settings import Run
from earnlens.sources.landing import Landing


@dataclass(frozen=True)
class RunInputs:
    """Landing zone inputs scoped to a single run."""

    landing: Landing
    run: Run

    def prices(self) -> DataFrame:
        """Return adjusted monthly prices from provider bars. Raise if the window has none."""
        bars_df = prices.scan_price_window(self.landing.read("raw_bars"), self.run)
        return prices.monthly_prices(require_prices(bars_df, self.run))

    def prices_from_ticks(self) -> DataFrame:
        """Return unadjusted monthly prices aggregated from trades. Raise if the window has none."""
        ticks_df = prices.scan_tick_window(self.landing.read("ticks"), self.run)
        require_prices(prices.filter_valid_ticks(ticks_df), self.run)
        return prices.monthly_ohlcv(ticks_df).select(prices.PRICE_COLUMNS)

    @cached_property
    def seed_lines(self) -> DataFrame:
        """Parsed seed file lines, cached for reuse by validation, history and reports."""
        return materialize(history.scan_ratio_csv(self._optional("ratio_files")))

    @cached_property
    def seed_verdicts(self) -> Lookup:
        """Validation status of each seed file, cached for reuse by history and reports."""
        return history.file_statuses_from_lines(self.seed_lines)

    def history(self) -> DataFrame:
        """Return `ratio_history` if supplied, or build it from the seed files and the backup."""
        if "ratio_history" in self.landing.supplied:
            return self._optional("ratio_history").withColumn(
                "origin", F.lit("supplied")
            )
        backup_df = self._optional("backup_pairs")
        return history.history_with_fallback(
            self.seed_lines, backup_df, self.seed_verdicts
        )

    def fallback_tickers(self) -> DataFrame:
        """Return the tickers whose history falls back to the backup, with the reason."""
        files_df = self._optional("ratio_files")
        backup_df = self._optional("backup_pairs")
        return history.fallback_tickers(files_df, backup_df, self.seed_verdicts)

    def symbols(self) -> DataFrame:
        """Return the tracked tickers covered by the run."""
        return self._optional("symbols")

    def closing_quotes(self) -> DataFrame:
        """Return each ticker's last live ratio for every month that ended before the run."""
        responses_df = self.landing.read_optional("quote_responses")
        return quotes.closing_ratios(responses_df, self.symbols(), self.run)

    def live(self) -> DataFrame:
        """Return each ticker's live ratio for the month of the run."""
        responses_df = self.landing.read_optional("quote_responses")
        return quotes.current_live_ratio(responses_df, self.symbols(), self.run)

    def valuations(self) -> DataFrame:
        """Build unrounded valuation rows from the provider's prices."""
        return valuations.build_valuations(
            self.prices(), self.history(), self.live(), self.run.time
        )

    def _optional(self, name: str) -> DataFrame:
        return self.run.restrict(self.landing.read_optional(name))


def require_prices(prices_df: DataFrame, run: Run) -> DataFrame:
    """Return `prices_df` unchanged, or raise `NoPricesError` if it is empty."""
    if prices_df.isEmpty():
        raise NoPricesError(f"no usable price from {run.first_month} through {run.day}")
    return prices_df
