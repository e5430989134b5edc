"""Incremental runs that reuse a base run's stages when their inputs and config are unchanged."""

from __future__ import annotations

from dataclasses import dataclass, field, fields, replace
from functools import cached_property
from typing import Any

from equisift.plans.screen import Screen


def _reusable_stage(stage: str) -> cached_property:
    def resolve_stage(run: IncrementalScreen) -> Any:
        return getattr(
            run.base if stage in run.shared else super(IncrementalScreen, run), stage
        )

    return cached_property(resolve_stage)


@dataclass
class IncrementalScreen(Screen):
    """A run that reuses each stage of `base` whose inputs and config are unchanged.

    For example, a retry with corrected quotes or a different upside threshold does not re-read
    prices. Reused stages are still computed lazily. Two inputs match if they are the same
    DataFrame object or have the same source, whose files must not change between the runs.
    """

    base: Screen = field(kw_only=True, repr=False)
    shared: set[str] = field(init=False)

    universe = _reusable_stage("universe")
    market = _reusable_stage("market")
    appraiser = _reusable_stage("appraiser")
    n_quoted = _reusable_stage("n_quoted")
    factor_weeks = _reusable_stage("factor_weeks")
    measured = _reusable_stage("measured")

    @classmethod
    def of(cls, run: Screen, base: Screen) -> IncrementalScreen:
        """Create an incremental run on top of `base` with the inputs and config of `run`."""
        return cls(
            **{f.name: getattr(run, f.name) for f in fields(Screen) if f.init},
            base=base,
        )

    def __post_init__(self) -> None:
        base = self.base
        same_universe = self.limit == base.limit and self._reads_same(
            "nse_map", "bse_map", "companies"
        )
        same_market = self._reads_same("valuation_inputs")
        # The upside threshold only applies after the fit. Proxy factors depend on every input.
        same_factors = (
            replace(self.config, min_upside_pct=base.config.min_upside_pct)
            == base.config
            and not self.config.approximate_factors
            and self._reads_same("factor_returns")
        )
        same_prices = self.one_bar_per_day == base.one_bar_per_day and self._reads_same(
            "daily_prices", "corporate_actions"
        )
        reusable_by_stage = {
            "universe": same_universe,
            "market": same_market,
            "appraiser": same_market and self.model == base.model,
            "n_quoted": same_universe and same_market,
            "factor_weeks": same_factors,
            "measured": same_universe
            and same_factors
            and same_prices
            and self.measure == base.measure,
        }
        self.shared = {
            stage for stage, is_reusable in reusable_by_stage.items() if is_reusable
        }

    def _reads_same(self, *tables: str) -> bool:
        inputs = self.inputs
        base_inputs = self.base.inputs

        def is_same_input(table: str) -> bool:
            if inputs.source(table) == base_inputs.source(table):
                return True
            both_exist = inputs.exists(table) and base_inputs.exists(table)
            return both_exist and inputs.read_whole(table) is base_inputs.read_whole(
                table
            )

        return all(map(is_same_input, tables))

    def _counted(self, metric_name: str, stage: str) -> int:
        return (self.base if stage in self.shared else super())._counted(
            metric_name, stage
        )
