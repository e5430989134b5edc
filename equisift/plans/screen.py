"""The monthly screening pipeline: builds a snapshot from listings, prices and fundamentals."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, time
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from equisift.config import ScreenConfig
from equisift.errors import InputError
from equisift.operators import (
    adjustments,
    factor_model,
    factor_proxies,
    fundamentals,
    prices,
    screen,
    valuation,
)
from equisift.operators.universe import (
    STOCK_COLUMNS,
    UNIVERSE_ORDER_COLUMN,
    limit_universe,
)
from equisift.plans.export import SnapshotExport
from equisift.plans.gate import Coverage, CoverageValidator
from equisift.plans.universe import load_universe, require_stocks
from equisift.plans.valuation import load_market
from equisift.sources.inputs import Inputs
from equisift.sources.schemas import STOCK_RECORD_SCHEMA
from equisift.sources.snapshots import publish_snapshot, read_snapshot
from equisift.sources.tables import Table
from equisift.toolkit.concurrency import run_concurrently
from equisift.toolkit.metrics import ObservedMetrics
from equisift.toolkit.scratch import checkpoint, new_scratch_path

log = logging.getLogger(__name__)

# Scheduled run time (UTC) and the number of stocks in a trial run.
RUN_TIME_OF_DAY = time(3, 0)
TRIAL_LIMIT = 10

# Trial runs with up to this many tickers push an IN filter down to the price scan.
_MAX_NAMED_TICKERS = 1_000

_REQUIRED_INPUTS = (
    "daily_prices",
    "valuation_inputs",
    "key_metrics",
    "annual_profit_loss",
)
_OPTIONAL_INPUTS = ("nse_map", "bse_map", "companies", "factor_returns")

# Maps each row count, in pipeline order, to the `Screen` stage that records it.
_STAGE_BY_COUNT_NAME = {
    "nse_listings": "universe",
    "bse_listings": "universe",
    "available": "universe",
    "universe": "universe",
    "with_returns": "measured",
    "high_sharpe": "measured",
    "undervalued": "undervalued",
}


@dataclass
class Screen:
    """The stages of a single screening run. Each is computed on first access and then cached.

    `model` is the valuation model and `measure` the factor model; both are pluggable. `limit`
    makes this a trial run over the first N stocks of the universe. Set `one_bar_per_day` only if
    the prices are already deduplicated to daily closes, as in a `PriceHistory`.
    """

    inputs: Inputs
    config: ScreenConfig
    model: valuation.ValuationModel = valuation.sector_median_pe
    limit: int | None = None
    measure: Callable[[DataFrame, DataFrame, ScreenConfig], DataFrame] = (
        screen.ticker_metrics
    )
    one_bar_per_day: bool = False
    _counts: ObservedMetrics = field(
        default_factory=ObservedMetrics, init=False, repr=False
    )

    @cached_property
    def universe(self) -> DataFrame:
        """The stocks that this run screens."""
        stocks = load_universe(self.inputs, self._counts)
        if self.limit is None:
            return stocks
        return checkpoint(
            self._counts.watch(limit_universe(stocks, self.limit), "universe")
        )

    @cached_property
    def bars(self) -> DataFrame:
        """The daily bars used to compute returns, adjusted if `config.adjust_closes` is set."""
        bars = self.inputs.read_bars(self.config.first_day, self.config.last_day)
        if not self.config.adjust_closes:
            return bars
        return self.adjust(prices.daily_closes(bars, self.config))

    @cached_property
    def series(self) -> DataFrame:
        """The weekly series of every ticker in the price table."""
        return prices.weekly_series(
            self.bars, self.config, one_per_day=self.one_bar_per_day
        )

    @cached_property
    def universe_series(self) -> DataFrame:
        """The weekly series of the tickers in the universe."""
        bars = self.bars
        if self.limit is not None and self.limit <= _MAX_NAMED_TICKERS:
            bars = bars.filter(
                col("ticker").isin([row.ticker for row in self.universe.collect()])
            )
        return prices.weekly_series(
            bars, self.config, self.universe, self.one_bar_per_day
        )

    @cached_property
    def returns(self) -> DataFrame:
        """The weekly returns of every ticker with enough history."""
        return prices.weekly_returns(self.series, self.config)

    @cached_property
    def factor_weeks(self) -> DataFrame:
        """The weekly factors from the primary source, else the fallback, else proxies if enabled."""
        if not self.config.approximate_factors:
            return factor_model.select_factors(
                self.inputs.read("factor_returns"), self.config
            )
        factor_returns = self.inputs.read_or_empty("factor_returns")
        if not (
            weeks := factor_model.select_factors(factor_returns, self.config)
        ).isEmpty():
            return weeks
        log.warning(
            "No factor week is usable: approximating the factors from the universe"
        )
        return checkpoint(
            factor_model.get_complete_factor_weeks(self.proxy_factors(), self.config)
        )

    @cached_property
    def aligned_returns(self) -> DataFrame:
        """The weekly returns joined to the factors for the same week."""
        return factor_model.align_factors(self.returns, self.factor_weeks, self.config)

    @cached_property
    def measured(self) -> DataFrame:
        """The universe joined to its `ticker_metrics`, which are null for stocks without prices."""
        metrics = self.measure(self.universe_series, self.factor_weeks, self.config)
        if "n_closes" not in metrics.columns:
            metrics = prices.count_price_history(self.universe_series).join(
                metrics, "ticker", "left"
            )
        stocks = self._counts.watch(
            self.universe.join(metrics, "ticker", "left"),
            priced=count("n_closes"),
            with_returns=count_if(prices.has_enough_history(self.config)),
            high_sharpe=count_if(factor_model.passes_sharpe(self.config)),
        )
        return checkpoint(stocks)

    @cached_property
    def candidates(self) -> DataFrame:
        """The stocks that pass the factor screen."""
        return self.measured.filter(factor_model.passes_sharpe(self.config))

    @cached_property
    def market(self) -> DataFrame:
        """The latest quote for every ticker, including those outside the universe."""
        return load_market(self.inputs)

    @cached_property
    def appraiser(self) -> valuation.ValuationPredictor:
        """The valuation model, fitted on `market`."""
        return self.model(self.market)

    @cached_property
    def valued(self) -> DataFrame:
        """`measured` with each stock's quote, fair P/E, fair price, upside and `undervalued` flag."""
        stocks, predict = run_concurrently(
            self.inputs.spark, lambda: self.measured, lambda: self.appraiser
        )
        return valuation.with_fair_value(predict(self.quote(stocks)), self.config)

    @cached_property
    def valued_candidates(self) -> DataFrame:
        """The candidates with their valuations. Filter pushdown avoids valuing any other stock."""
        return self.valued.filter(factor_model.passes_sharpe(self.config))

    @cached_property
    def undervalued(self) -> DataFrame:
        """The candidates that also pass the valuation screen."""
        stocks = self.valued_candidates.filter("undervalued")
        return checkpoint(self._counts.watch(stocks, "undervalued"))

    @cached_property
    def picks(self) -> DataFrame:
        """The snapshot record and universe sort key of each stock that passes both screens."""
        return checkpoint(
            self.enrich(self.undervalued).select(
                *STOCK_RECORD_SCHEMA.names, UNIVERSE_ORDER_COLUMN
            )
        )

    @cached_property
    def n_quoted(self) -> int:
        """The number of stocks in the universe whose latest quote has a P/E."""
        return self.universe.join(
            valuation.filter_profitable(self.market), "ticker", "semi"
        ).count()

    @property
    def coverage(self) -> Coverage:
        """The price and quote coverage of the universe."""
        return Coverage(
            self.n_rows("universe"), self._counted("priced", "measured"), self.n_quoted
        )

    def n_rows(self, stage: str) -> int:
        """Return a stage's row count, which is collected as an observed metric during the run."""
        return self._counted(stage, _STAGE_BY_COUNT_NAME[stage])

    def funnel(self, last_stage: str = "undervalued") -> dict[str, int]:
        """Return the row count of each stage up to and including `last_stage`, in order."""
        stages = list(_STAGE_BY_COUNT_NAME)
        return {
            stage: self.n_rows(stage)
            for stage in stages[: stages.index(last_stage) + 1]
        }

    def _counted(self, metric_name: str, stage: str) -> int:
        getattr(self, stage)
        return self._counts[metric_name]

    def with_bars(self, bars: DataFrame) -> Screen:
        """Return a copy of this run with different daily bars, reusing price-independent stages."""
        inputs = self.inputs.with_sources(daily_prices=bars)
        new_run = replace(self, inputs=inputs, one_bar_per_day=False)
        new_run.universe, new_run.market, new_run.appraiser = (
            self.universe,
            self.market,
            self.appraiser,
        )
        new_run._counts = ObservedMetrics(self._counts)
        return new_run

    def adjust(self, closes: DataFrame) -> DataFrame:
        """Back-adjust daily closes for the splits and dividends in the lookback window."""
        actions = adjustments.get_effective_actions(
            self.inputs.read("corporate_actions"), self.config
        )
        return adjustments.to_daily_bars(adjustments.adjust_closes(closes, actions))

    def proxy_factors(self, from_filings: bool = False) -> DataFrame:
        """Compute proxy factors by sorting the universe on current fundamentals or yearly filings.

        Zero and erroneous closes are excluded; see `filter_tradable_prices`.
        """
        if from_filings:
            sides = factor_proxies.assign_yearly_sides(
                self.universe, self.inputs.read("company_filings")
            )
        else:
            sides = factor_proxies.assign_portfolio_sides(
                self.enrich(self.quote(self.universe))
            )
        get_lookback_closes = partial(prices.daily_closes, config=self.config)
        closes = prices.reduce_bars_for_stocks(
            self.universe, self.bars, get_lookback_closes
        )
        tradable = adjustments.filter_tradable_prices(closes)
        series = prices.weekly_series(tradable, self.config, self.universe)
        returns = prices.compute_adjacent_week_returns(series, self.config)
        return factor_proxies.proxy_factors(returns, sides, self.config)

    def quote(self, stocks: DataFrame) -> DataFrame:
        """Left join each stock's latest quote and add a `has_quote` flag."""
        quotes = self.market.withColumn("has_quote", lit(True))
        return stocks.join(quotes, "ticker", "left").fillna({"has_quote": False})

    def enrich(self, stocks: DataFrame) -> DataFrame:
        """Add market value, revenue growth and net margin."""
        return fundamentals.attach_fundamentals(
            stocks,
            self.inputs.read("key_metrics"),
            self.inputs.read("annual_profit_loss"),
        )

    def scratch(self, purpose: str) -> str:
        """Return a new path in the shared scratch folder for temporary results."""
        return new_scratch_path(self.inputs.spark, purpose)


@dataclass(frozen=True)
class MonthlyResult:
    """The published records, per-stage row counts, coverage and snapshot path of a monthly run."""

    records: DataFrame
    stage_counts: dict[str, int]
    coverage: Coverage
    snapshot_path: str


def _log_stage_counts(counts: dict[str, int]) -> None:
    for stage, n_rows in counts.items():
        log.info("Stage %s: %d", stage, n_rows)


def _validate_screen_inputs(run: Screen) -> None:
    """Fail fast, before reading prices, if the universe is empty or no factor week is usable."""
    *_, factors_missing = run_concurrently(
        run.inputs.spark,
        lambda: require_stocks(run.n_rows("universe")),
        lambda: run.market,
        lambda: run.factor_weeks.isEmpty(),
    )
    if factors_missing:
        date_range = f"{run.config.first_day} to {run.config.last_day}"
        raise InputError(
            f"no factor week from {date_range} is usable: supply or approximate the factors"
        )


def _validate_coverage(run: Screen, validator: CoverageValidator) -> None:
    """Raise `CoverageError` if the run's price or quote coverage is insufficient.

    The valuation model is fitted concurrently with the price metrics, but only if the quotes pass
    validation.
    """

    def fit_valuation() -> valuation.ValuationPredictor | None:
        return (
            None
            if validator.quote_shortfall(run.n_quoted, run.n_rows("universe"))
            else run.appraiser
        )

    run_concurrently(run.inputs.spark, lambda: run.measured, fit_valuation)
    log.info("Coverage: %s", run.coverage)
    validator.admit(run.coverage)


def run_monthly_screen(
    run: Screen,
    snapshot_location: str,
    run_time: datetime | None = None,
    export: SnapshotExport | None = None,
) -> MonthlyResult:
    """Screen the universe and replace the snapshot, even if no stock passes.

    The run fails if the universe is empty or no factor week is usable, and raises `CoverageError`
    if price or quote coverage is insufficient. Trial runs skip the coverage check, since their few
    stocks may all lack data. The snapshot is replaced only after every stage has succeeded. Its
    timestamp defaults to the scheduled run time, so reruns are idempotent. If `export` is given,
    the snapshot is exported after publishing.
    """
    run.inputs.check(_REQUIRED_INPUTS, _OPTIONAL_INPUTS)
    _validate_screen_inputs(run)
    if run.limit is None:
        _validate_coverage(
            run,
            CoverageValidator.before(run.inputs.spark, snapshot_location, run.config),
        )
    _log_stage_counts(run.funnel())
    path = publish_snapshot(
        run.picks,
        UNIVERSE_ORDER_COLUMN,
        snapshot_location,
        run_time or datetime.combine(run.config.run_date, RUN_TIME_OF_DAY),
        run.config.run_date,
        coverage=asdict(run.coverage),
    )
    if export:
        export.write(read_snapshot(run.inputs.spark, snapshot_location))
    return MonthlyResult(
        run.picks.drop(UNIVERSE_ORDER_COLUMN), run.funnel(), run.coverage, path
    )


def write_candidates(run: Screen, output: str) -> DataFrame:
    """Run only the factor screen and write the stocks that pass to `<output>/candidates`."""
    require_stocks(run.n_rows("universe"))
    _log_stage_counts(run.funnel("high_sharpe"))
    candidates = run.candidates.select(
        *STOCK_COLUMNS, "expected_sharpe", "expected_return"
    )
    return Table(run.inputs.spark, f"{output}/candidates").replace(candidates)


def write_valuations(run: Screen, output: str) -> DataFrame:
    """Value every candidate with a quote and write the results to `<output>/scored_candidates`."""
    scored = run.valued_candidates.filter("has_quote").select(
        "ticker",
        "current_price",
        "eps",
        "actual_pe",
        "predicted_pe",
        "fair_price",
        "valuation_upside_pct",
        "undervalued",
    )
    return Table(run.inputs.spark, f"{output}/scored_candidates").replace(scored)


def write_proxy_factors(
    run: Screen, output: str, from_filings: bool = False
) -> DataFrame:
    """Approximate the factors from the universe, and store them as `<output>/proxy_factors`.

    The table can serve as the `factor_returns` input of a run that has no other source.
    """
    factors = run.proxy_factors(from_filings)
    return Table(run.inputs.spark, f"{output}/proxy_factors").replace(factors)
