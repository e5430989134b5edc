"""Data quality checks that run after screening and before publishing.

A price or quote provider outage looks the same as a month with no picks. Coverage distinguishes
the two by counting the stocks in the universe that had the data needed to be picked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from equisift.config import ScreenConfig
from equisift.errors import InputError
from equisift.sources.versions import get_current_version


@dataclass(frozen=True)
class Coverage:
    """Stock counts: in the universe, with a close in the lookback, and with a quoted P/E."""

    n_universe: int
    n_priced: int
    n_quoted: int

    def __str__(self) -> str:
        return f"{self.n_priced} of {self.n_universe} stocks have prices, {self.n_quoted} a quote"


class CoverageError(InputError):
    """Raised when a run fails coverage validation.

    `reason` is `no_`, `too_few_` or `lost_`, followed by `prices` or `quotes`.
    """

    def __init__(self, reason: str, coverage: Coverage) -> None:
        super().__init__(f"the run is not published ({reason}): {coverage}")
        self.reason = reason
        self.coverage = coverage


@dataclass(frozen=True)
class CoverageValidator:
    """Validates coverage against the configured thresholds and the currently published snapshot."""

    config: ScreenConfig
    published: Coverage = Coverage(0, 0, 0)

    @classmethod
    def before(
        cls, spark: SparkSession, snapshot_location: str, config: ScreenConfig
    ) -> CoverageValidator:
        """Create a validator that uses the current snapshot's coverage, if any, as its baseline."""
        version = get_current_version(spark, snapshot_location)
        published_counts = version.notes.get("coverage") if version else None
        return (
            cls(config, Coverage(**published_counts))
            if published_counts
            else cls(config)
        )

    def price_shortfall(self, n_priced: int, n_universe: int) -> str | None:
        """Return the failure reason if price coverage is insufficient, otherwise None."""
        min_count_x100 = self.config.min_priced_pct * n_universe
        return self._shortfall(
            "prices", n_priced, min_count_x100, self.published.n_priced
        )

    def quote_shortfall(self, n_quoted: int, n_universe: int) -> str | None:
        """Return the failure reason if quote coverage is insufficient, otherwise None."""
        min_count_x100 = self.config.min_quoted_pct * n_universe
        return self._shortfall(
            "quotes", n_quoted, min_count_x100, self.published.n_quoted
        )

    def admit(self, coverage: Coverage) -> None:
        """Raise `CoverageError` if coverage is too low to publish. Prices are checked first."""
        for reason in (
            self.price_shortfall(coverage.n_priced, coverage.n_universe),
            self.quote_shortfall(coverage.n_quoted, coverage.n_universe),
        ):
            if reason:
                raise CoverageError(reason, coverage)

    def _shortfall(
        self, dataset: str, n_covered: int, min_count_x100: float, n_previous: int
    ) -> str | None:
        if n_covered == 0:
            return f"no_{dataset}"
        if 100 * n_covered < min_count_x100:
            return f"too_few_{dataset}"
        if (
            100 * (n_previous - n_covered)
            > self.config.max_coverage_loss_pct * n_previous
        ):
            return f"lost_{dataset}"
        return None
