"""Per-ticker and per-session state aggregators for the live tables; see `keyed_state`."""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from equisift.functions.regression import least_squares

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One traded week, with fields in the sort order used to select its closing bar.
# Dates are epoch days and timestamps are epoch microseconds.
WEEK_DTYPE = np.dtype(
    [
        ("friday", "<i4"),
        ("day", "<i4"),
        ("fetched_at", "<i8"),
        ("close", "<f8"),
        ("days", "u1"),
    ]
)


@dataclass(frozen=True)
class TickerWeeksAggregator:
    """Tracks a ticker's closing bar per traded week, plus a bitmask of the days with a close.

    State takes 25 bytes per week, regardless of how often the ticker is polled. `report` regresses
    excess returns on `factors`, which has one row per entry in `factor_fridays`. `n_obs` is 0 if
    the ticker has too little history to model.
    """

    factor_fridays: np.ndarray
    factors: np.ndarray
    weekly_risk_free: float
    min_closes: int
    min_returns: int

    report_schema = "n_obs long, premium double, volatility double"

    def summarise(self, table: pa.Table) -> dict[str, bytes]:
        tickers = table["ticker"].combine_chunks().dictionary_encode()
        bars = np.empty(len(table), WEEK_DTYPE)
        for name in WEEK_DTYPE.names:
            bars[name] = table[name].to_numpy()
        weeks, ticker_ids = _merge_weekly_bars(bars, tickers.indices.to_numpy())
        groups = np.split(weeks, np.flatnonzero(np.diff(ticker_ids)) + 1)
        return dict(
            zip(tickers.dictionary.to_pylist(), (group.tobytes() for group in groups))
        )

    def merge(self, summaries: Sequence[bytes]) -> bytes:
        bars = np.frombuffer(b"".join(summaries), WEEK_DTYPE)
        return _merge_weekly_bars(bars, np.zeros(len(bars), np.int8))[0].tobytes()

    def report(self, summary: bytes) -> tuple[int, float, float]:
        weeks = np.frombuffer(summary, WEEK_DTYPE)
        fridays, closes = weeks["friday"], weeks["close"]
        # Forward-fill missing weeks. Returns are undefined in the first week or after a zero close.
        prev_idx = np.searchsorted(fridays, self.factor_fridays, "left") - 1
        curr_idx = np.searchsorted(fridays, self.factor_fridays, "right") - 1
        valid = (
            (prev_idx >= 0)
            & (self.factor_fridays <= fridays[-1])
            & (closes[prev_idx] != 0)
        )
        n_closes = np.unpackbits(weeks["days"]).sum()
        n_returns = np.diff(fridays)[closes[:-1] != 0].sum() // 7
        if (
            n_closes < self.min_closes
            or n_returns < self.min_returns
            or not valid.any()
        ):
            return 0, np.nan, np.nan

        with np.errstate(all="ignore"):
            excess = (
                closes[curr_idx[valid]] / closes[prev_idx[valid]]
                - 1
                - self.weekly_risk_free
            )
            intercept = np.ones(len(excess))
            deviations = excess - excess.mean()
            variables = np.column_stack([intercept, self.factors[valid], deviations])
            sums = (variables.T @ variables)[np.triu_indices(variables.shape[1])]
            fit = least_squares(
                sums[None], np.array([np.ptp(excess) == 0]), self.factors.shape[1]
            )
        return len(excess), fit["premium"][0], fit["volatility"][0]


def _merge_weekly_bars(
    bars: np.ndarray, ticker_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the closing bars and their ticker IDs, one per ticker and week, sorted in that order.

    Each closing bar's `days` is the bitwise OR of all day bitmasks for that ticker and week.
    """
    order = np.lexsort((bars["close"], bars["fetched_at"], bars["day"], ticker_ids))
    fridays = bars["friday"][order]
    ticker_ids = ticker_ids[order]
    last_idx = np.flatnonzero(
        np.append((np.diff(fridays) != 0) | (np.diff(ticker_ids) != 0), True)
    )
    closing_bars = bars.take(order[last_idx])
    closing_bars["days"] = np.bitwise_or.reduceat(
        bars["days"][order], np.append(0, last_idx[:-1] + 1)
    )
    return closing_bars, ticker_ids[last_idx]


class SessionEditsAggregator:
    """Tracks a session's edit count, latest restore and sector choice, and hidden symbols.

    Only symbols hidden after the latest restore are retained. Superseded edits cannot affect the
    result, whatever arrives later, so state grows only with the number of hidden symbols. Edits
    are ordered by the list [edited_at, edit_id]; the empty list sorts first.
    """

    report_schema = "n_edits long, last_edit_at long, sector string, n_excluded long, excluded string"

    def summarise(self, table: pa.Table) -> dict[int, bytes]:
        edits_by_session = defaultdict(list)
        names = ("session_id", "edited_at", "edit_id", "action", "symbol", "sector")
        columns = [table[name].to_pylist() for name in names]
        for session_id, *sort_key, action, symbol, sector in zip(*columns):
            restore = sort_key if action == "restore" else []
            choice = [*sort_key, sector] if action == "choose" else []
            hidden = {symbol: sort_key} if action == "hide" else {}
            edits_by_session[session_id].append(
                (1, sort_key[0], restore, choice, hidden)
            )
        return {
            session_id: self._combine(edits)
            for session_id, edits in edits_by_session.items()
        }

    def merge(self, summaries: Sequence[bytes]) -> bytes:
        return self._combine([json.loads(summary) for summary in summaries])

    def report(self, summary: bytes) -> tuple[int, int, str | None, int, str]:
        n_edits, last_edit_at, _, choice, hidden = json.loads(summary)
        return (
            n_edits,
            last_edit_at,
            choice[-1] if choice else None,
            len(hidden),
            ",".join(hidden),
        )

    @staticmethod
    def _combine(partials: Sequence[Sequence]) -> bytes:
        counts, timestamps, restores, choices, hidden_maps = zip(*partials)
        last_restore, still_hidden = max(restores), {}
        for hidden in hidden_maps:
            for symbol, sort_key in hidden.items():
                if sort_key > still_hidden.get(symbol, last_restore):
                    still_hidden[symbol] = sort_key
        combined = [
            sum(counts),
            max(timestamps),
            last_restore,
            max(choices),
            still_hidden,
        ]
        return json.dumps(combined, sort_keys=True).encode()
