"""Generate a small, complete set of input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted JSON documents.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from equisift.config import FACTORS
from equisift.sources.schemas import INPUT_SCHEMAS
from tests.support import INF, NAN, make_arrow_table, utc_timestamp

SYMBOLS = [
    "NA",
    "HOT",
    "A&B",
    "ÉCU",
    "\U0001d49c",
    "Ａ",
    *(f"S{n:02d}" for n in range(54)),
]
SECTORS = ["Industrials"] * 4 + [
    "Energy",
    "energy",
    " Energy",
    "All",
    "Unknown",
    "",
    None,
    "Öl",
]
NAMES = [
    None,
    "",
    " \t",
    "Plain",
    ' a, "b" \\',
    "line\nbreak",
    "cr\r\nlf\rend",
    "कंपनी",
    "NaN",
    "#x",
]
PADDINGS = ["", "", "", " ", "\t", "\xa0", "\u3000\n"]
FRIDAYS = [date(2013, 12, 6) + timedelta(weeks=n) for n in range(636)]


def write_edge_case_inputs(folder: Path, seed: int = 0) -> str:
    """Write all input tables into a folder and return its path."""
    rng = random.Random(seed)
    factors = {week: [rng.gauss(0.004, 0.02) for _ in FACTORS] for week in FRIDAYS}
    tables = {
        "nse_map": _generate_listings(rng, SYMBOLS[:45]),
        "bse_map": _generate_listings(rng, SYMBOLS[35:55]),
        "companies": _generate_companies(rng),
        "key_metrics": _generate_key_metrics(rng),
        "annual_profit_loss": _generate_statements(rng),
        "daily_prices": _generate_bars(rng, factors),
        "price_batches": _generate_responses(rng),
        "factor_returns": _generate_factor_rows(rng, factors),
        "valuation_inputs": _generate_quotes(rng),
        "snapshot_files": _generate_documents(rng),
        "exclusions": [
            (symbol,) for symbol in ["S01", "S01", "s02", " S03", "GONE", "A&B"]
        ],
        "dashboard_edits": _generate_edits(rng),
        "corporate_actions": _generate_notices(rng),
        "company_filings": _generate_filings(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def _add_row_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    row_ids = rng.sample(range(-50, 10 * len(rows)), len(rows))
    return [(row_id, *row) for row_id, row in zip(row_ids, rows)]


def _add_text_noise(rng: random.Random, text: str) -> str:
    return (
        rng.choice(PADDINGS)
        + rng.choice([text, text, text.lower()])
        + rng.choice(PADDINGS)
    )


def _pick_skewed_symbol(rng: random.Random) -> str:
    return "HOT" if rng.random() < 1 / 3 else rng.choice(SYMBOLS)


def _to_ticker(symbol: str) -> str:
    return symbol + (".BO" if symbol in SYMBOLS[45:55] else ".NS")


def _maybe_corrupt(
    rng: random.Random,
    value: float,
    rate: float,
    bad_values=(None, NAN, INF, 0.0, -3.0),
):
    return rng.choice(bad_values) if rng.random() < rate else value


def _generate_listings(rng: random.Random, symbols: list[str]) -> list[tuple]:
    rows = [
        (_add_text_noise(rng, symbol), f" IN{symbol}\xa0", rng.choice(NAMES))
        for symbol in symbols
    ]
    edge_case_isins = [
        None,
        "",
        "NA",
        " N/A",
        "nan",
        "NAN",
        "INHOT",
        "inhot",
        "INS07",
        "S53",
    ]
    for _ in range(25):
        symbol = rng.choice([None, " ", rng.choice(symbols), symbols[1]])
        rows.append((symbol, rng.choice(edge_case_isins), rng.choice(NAMES)))
    chain_nodes = rng.sample(range(100), 20)
    for edge_id, edge in enumerate(zip(chain_nodes, chain_nodes[1:])):
        rows += [(f"C{node}", f"LINK{edge_id}", "Chain") for node in edge]
    return _add_row_ids(rng, rows)


def _generate_companies(rng: random.Random) -> list[tuple]:
    symbols = [*SYMBOLS, *(_pick_skewed_symbol(rng) for _ in range(30))]
    rows = [
        (_add_text_noise(rng, symbol), rng.choice([1] * 12 + [0, -1, 2, None]))
        for symbol in symbols
    ]
    return _add_row_ids(rng, [*rows, (None, 1), ("\xa0", 1)])


def _pick_raw_symbol(rng: random.Random) -> str | None:
    symbol = _pick_skewed_symbol(rng)
    return rng.choice([symbol] * 12 + [_add_text_noise(rng, symbol), None, "", "STRAY"])


def _generate_key_metrics(rng: random.Random) -> list[tuple]:
    values = (
        _maybe_corrupt(rng, rng.uniform(1, 1e5), 0.3, (None, NAN, 0.0))
        for _ in range(150)
    )
    return _add_row_ids(rng, [(_pick_raw_symbol(rng), value) for value in values])


def _generate_statements(rng: random.Random) -> list[tuple]:
    valid_labels = ["Mar {}", "{}", "dEC {}", "Jan \t{}", "Sep\xa0{}"]
    invalid_labels = [
        "TTM",
        "Sep {} ttm",
        "March {}",
        "Mar {} 9m",
        " {}",
        "Mar {}\n",
        "Mar{}",
        "Foo {}",
        "",
    ]
    labels = (
        valid_labels * 8
        + invalid_labels
        + ["0001", "0000", "Jan 0001", "Feb 0001", "२०२१", "20211"]
    )
    rows = []
    for _ in range(450):
        label = rng.choice(labels).format(rng.randint(2018, 2025))
        sales, profit = (
            _maybe_corrupt(rng, rng.uniform(1, 900), 0.2, (None, NAN, 0.0, -7.0))
            for _ in "sp"
        )
        rows.append(
            (
                _pick_raw_symbol(rng),
                _maybe_corrupt(rng, label, 0.03, [None]),
                sales,
                profit,
            )
        )
    return _add_row_ids(rng, rows)


def _generate_factor_rows(
    rng: random.Random, factors: dict[date, list[float]]
) -> list[tuple]:
    rows = []
    for week, values in factors.items():
        # The primary source starts late, so the earlier monthly runs must use the fallback.
        sources = ["fallback", "other"] + ["primary"] * (week >= date(2024, 5, 20))
        for source in sources:
            noisy_values = [value + rng.gauss(0, 0.002) for value in values]
            if rng.random() > 0.02:
                rows.append(
                    (
                        week,
                        source,
                        *(
                            _maybe_corrupt(rng, v, 0.005, (None, NAN, INF))
                            for v in noisy_values
                        ),
                    )
                )
    return rows


def _generate_bars(rng: random.Random, factors: dict[date, list[float]]) -> list[tuple]:
    rows = [
        ("VOID.NS", date(2025, 3, 3), close, utc_timestamp(date(2025, 3, 3)))
        for close in (None, NAN, -INF)
    ]
    for ticker in [*map(_to_ticker, SYMBOLS[:-3]), "OUTSIDE", "s00.ns"]:
        n_weeks = rng.choice([2, 6, 7, 9, 10, 12, 14, 60, 100, 156, 157, 636, 636])
        start = len(FRIDAYS) - n_weeks - (rng.randrange(80) if n_weeks < 60 else 0)
        trade_probability = rng.choice([0.05, 0.2, 0.2, 0.5])
        is_constant = rng.random() < 0.08
        corruption_rate = rng.choice([0, 0, 0, 0.03])
        betas, price = [rng.uniform(-0.2, 1) for _ in FACTORS], 100.0
        for friday in FRIDAYS[start : start + n_weeks]:
            weekly_return = sum(
                b * f for b, f in zip(betas, factors[friday])
            ) + rng.gauss(0, 0.01)
            price *= 1 if is_constant else 1 + weekly_return
            for day in (friday - timedelta(days=offset) for offset in range(7)):
                if rng.random() < trade_probability:
                    for _ in range(
                        12 if ticker == "HOT.NS" else rng.choice([1, 1, 1, 3])
                    ):
                        close = (
                            price
                            if is_constant
                            else round(price + rng.choice([0, 0, 0.5]), 2)
                        )
                        fetched_at = utc_timestamp(
                            day, rng.choice([-2, 12, 12, 20, 24, 900])
                        )
                        rows.append(
                            (
                                ticker,
                                day,
                                _maybe_corrupt(rng, close, corruption_rate),
                                fetched_at,
                            )
                        )
    cloned_bars = [
        (f"TWIN{n}", *bar[1:]) for bar in rows if bar[0] == "S00.NS" for n in range(3)
    ]
    return rows + cloned_bars + rng.sample(rows, 200)


def _generate_responses(rng: random.Random) -> list[tuple]:
    headers = [
        "Close",
        "Close",
        "close",
        "CLOSE*",
        "Close_raw",
        "Adj Close",
        " Close",
        "Open",
        None,
    ]
    rows = []
    for batch in range(30):
        requested = [
            _to_ticker(symbol)
            for symbol in rng.sample(SYMBOLS, rng.choice([0, 1, 10, 10]))
        ]
        for attempt in rng.sample([1, 2, 3], rng.randint(1, 3)):
            first_day = rng.choice(
                [date(2025, 12, 29), date(2026, 1, 8), date(2026, 1, 29)]
            )
            days = [
                _maybe_corrupt(rng, first_day + timedelta(n), 0.1, (None, first_day))
                for n in range(5)
            ]
            n_missing = rng.choice([0, 1, 2, 10])
            returned = requested[n_missing:] + rng.choice([[], [None], ["EXTRA.NS"]])
            columns = [
                {"ticker": ticker, "heading": rng.choice(headers), "cells": _cells(rng)}
                for ticker in returned * 2
            ] + rng.choice([[], [None]])
            rows.append(
                (
                    batch,
                    attempt,
                    utc_timestamp(first_day, rng.choice([12, 12, 12.99, 13, 100])),
                    requested + rng.choice([[], [], [], [None]]),
                    rng.choice([None] * 6 + ["timed out", ""]),
                    _maybe_corrupt(rng, days, 0.1, (None, [])),
                    _maybe_corrupt(rng, columns, 0.1, (None, [])),
                )
            )
    return _add_row_ids(rng, rows)


def _cells(rng: random.Random) -> list[float] | None:
    cells = [
        _maybe_corrupt(rng, float(rng.randint(90, 95)), 0.2)
        for _ in range(rng.choice([3, 5, 5, 6]))
    ]
    return _maybe_corrupt(rng, cells, 0.05, [None])


def _generate_quotes(rng: random.Random) -> list[tuple]:
    tickers = [*map(_to_ticker, SYMBOLS[::-1][2:]), *(f"PEER{n}.NS" for n in range(40))]
    rows = []
    for ticker in tickers + [_to_ticker(_pick_skewed_symbol(rng)) for _ in range(60)]:
        quoted_at = utc_timestamp(date(2025, 12, rng.choice([1, 2])))
        price, eps = float(rng.choice([100, 100, rng.randint(20, 400)])), rng.choice(
            [5.0, 7.0]
        )
        metrics = [
            _maybe_corrupt(rng, n, 0.1)
            for n in (price, eps, price / eps, *(rng.random() for _ in "mdr"))
        ]
        rows.append(
            (
                ticker,
                quoted_at,
                rng.choice(SECTORS),
                rng.choice(SECTORS),
                *metrics,
                None,
            )
        )
    return _add_row_ids(rng, rows)


def _generate_stock_record(rng: random.Random) -> dict:
    symbol = _pick_skewed_symbol(rng)
    optional_fields = {
        "name": rng.choice(NAMES),
        "NAME": "not the name",
        "sector": rng.choice([*SECTORS, f"Only {symbol}"]),
        "expected_sharpe": rng.choice([1.005, 2, NAN, None]),
        "expected_return": rng.choice([0.12345, -0.0001, -0.0]),
        "fair_price": rng.choice([None, NAN, 0.005, 150.0, 2500.0, 1e22]),
        "market_cap_cr": rng.choice([0.5, 999.5, 1234567.5, -1234.5]),
        "npm_avg_3yr": rng.choice([0.25, 0.35, -2.45, 1e-9]),
    }
    upside = rng.choice([5.0, 5.0, 80.0, rng.uniform(0, 80)])
    fields = {
        name: value for name, value in optional_fields.items() if rng.random() < 0.9
    }
    return {
        "ticker": _to_ticker(symbol),
        "symbol": symbol,
        "valuation_upside_pct": upside,
        **fields,
    }


def _generate_documents(rng: random.Random) -> list[tuple]:
    rows = []
    for month in (5, 6, 7, 9, 10, 11, 12):
        run_date = date(2025, month, 1)
        valid = [
            json.dumps(
                {
                    **metadata,
                    "stocks": [_generate_stock_record(rng) for _ in range(20)],
                },
                indent=4,
            )
            for metadata in (
                {},
                {"last_updated": None},
                {"last_updated": f"{run_date} 03:00:00"},
            )
        ]
        malformed = [
            None,
            "",
            "null",
            valid[0][:-2],
            valid[0] + "]",
            valid[0] * 2,
            f"[{valid[0]}]",
        ]
        empty = [
            "{}",
            '{"stocks": null}',
            '{"last_updated": "2099-01-01", "stocks": []}',
        ]
        bodies = malformed if month == 7 else valid + rng.sample(malformed + empty, 4)
        rows += [(run_date, body) for body in bodies]
    return _add_row_ids(rng, rows)


def _generate_edits(rng: random.Random) -> list[tuple]:
    day = date(2025, 12, 5)
    rows = [(99, utc_timestamp(day), "mark", symbol, True, None) for symbol in SYMBOLS]
    for _ in range(600):
        symbol = _pick_skewed_symbol(rng)
        rows.append(
            (
                0 if rng.random() < 1 / 3 else rng.randrange(60),
                utc_timestamp(day, rng.randrange(5)),
                rng.choice(["mark"] * 24 + ["sector"] * 4 + ["restore", "scroll"]),
                rng.choice([symbol] * 8 + [symbol.lower(), "", None]),
                rng.choice([True] * 6 + [False, None]),
                rng.choice([*SECTORS, "Nowhere"]),
            )
        )
    edits = _add_row_ids(rng, rows)
    return edits + rng.sample(edits, 80)


def _generate_notices(rng: random.Random) -> list[tuple]:
    days = [None, *FRIDAYS[::9], *(friday - timedelta(3) for friday in FRIDAYS[-40:])]
    ratios = [None] * 5 + [2.0, 0.5, 1.1, 0.0, -2.0, NAN, INF]
    field_choices = days, ratios, [None, 1.5, 0.0, 1e9, NAN]
    rows = [
        (_to_ticker(_pick_skewed_symbol(rng)), *map(rng.choice, field_choices))
        for _ in range(500)
    ]
    return _add_row_ids(rng, rows)


def _generate_filings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(700):
        period_end = date(rng.randint(2014, 2025), 3, 31)
        filed_on = period_end + timedelta(rng.choice([45, 45, 91, 92, 500]))
        metrics = (_maybe_corrupt(rng, rng.uniform(1, 900), 0.1) for _ in range(5))
        rows.append((_pick_raw_symbol(rng), period_end, filed_on, *metrics))
    return _add_row_ids(rng, rows)
