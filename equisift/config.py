"""Configuration for a screening run."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from equisift.errors import SettingsError

# Market (net of the risk-free rate), size, value, profitability, investment and momentum.
FACTORS = ("mkt_rf", "smb", "hml", "rmw", "cma", "wml")

WEEKS_PER_YEAR = 52


@dataclass(frozen=True)
class ScreenConfig:
    """Run date, lookback window and selection thresholds for a screening run.

    The history minimums are inclusive. `min_sharpe` and `min_upside_pct` are exclusive: a stock
    exactly at either threshold fails.

    With `adjust_closes`, returns and price changes are computed from closes adjusted for splits
    and dividends. With `approximate_factors`, a run with no usable week of factor data builds
    proxy factors from its own stocks. Backfills and live tables ignore both options.

    Publishing requires at least one stock with prices and one with a quote. `min_priced_pct` and
    `min_quoted_pct` set the minimum coverage of the universe, and `max_coverage_loss_pct` limits
    how far either stock count may drop relative to the published snapshot.
    """

    run_date: date
    lookback_days: int = 3650
    min_daily_closes: int = 11
    min_weekly_returns: int = 6
    factors: tuple[str, ...] = FACTORS
    risk_free_rate: float = 0.065
    min_sharpe: float = 1.0
    min_upside_pct: float = 0.0
    adjust_closes: bool = False
    approximate_factors: bool = False
    min_priced_pct: float = 0.0
    min_quoted_pct: float = 0.0
    max_coverage_loss_pct: float = 100.0

    def __post_init__(self) -> None:
        if self.lookback_days < 1:
            raise SettingsError("lookback_days must be at least 1")
        if not self.factors or len(set(self.factors) & set(FACTORS)) != len(
            self.factors
        ):
            raise SettingsError(
                f"factors must be distinct names out of {', '.join(FACTORS)}"
            )
        coverage_limits = (
            self.min_priced_pct,
            self.min_quoted_pct,
            self.max_coverage_loss_pct,
        )
        if not all(0 <= pct <= 100 for pct in coverage_limits):
            raise SettingsError("limits on coverage must be percentages from 0 to 100")

    @property
    def first_day(self) -> date:
        """First day of the lookback window."""
        return self.run_date - timedelta(days=self.lookback_days)

    @property
    def last_day(self) -> date:
        """Last day of the lookback window. The run date is excluded as it has no close yet."""
        return self.run_date - timedelta(days=1)

    def in_lookback(self, column: str) -> Column:
        """Return a lookback window filter on a date column that supports predicate pushdown."""
        return col(column).between(self.first_day, self.last_day)

    def on(self, run_date: date) -> ScreenConfig:
        """Return a copy of this config with a different run date."""
        return replace(self, run_date=run_date)
