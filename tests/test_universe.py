"""Tests for universe rules on hand-computed cases and issuer grouping on long graph chains."""

import random

import pytest

from equisift import EmptyUniverseError, InputError, Inputs
from equisift.operators.issuers import connected_components
from equisift.plans.universe import (
    copy_fundamentals,
    ingest_listing_files,
    write_universe,
)
from equisift.sources.tables import read_table
from tests.support import make_df, collect_sorted

NSE_LINES = [
    (1, " aaa ", "OLD", "Superseded"),
    (2, "AAA", " IN1 ", None),
    (3, "AAA", "N/A", "Invalid, so it replaces nothing"),
    (4, "CCC", "IN2", "On NSE"),
    (5, "DDD", "IN2", "Same share"),
]
BSE_LINES = [(1, "BBB", "IN1", "On BSE"), (9, "CCC", "IN9", "Also on BSE")]


def make_inputs(spark, input_dir, **tables):
    return Inputs(
        spark,
        str(input_dir),
        {name: make_df(spark, name, tables[name]) for name in tables},
    )


def test_isin_deduplication_keeps_last_company_at_first_position(spark, tmp_path):
    companies = [
        (1, "AAA", 1),
        (2, "ccc", 1),
        (3, "BBB", 1),
        (4, "ZZZ", 1),
        (5, "DDD", 0),
    ]
    inputs = make_inputs(
        spark, tmp_path, nse_map=NSE_LINES, bse_map=BSE_LINES, companies=companies
    )
    write_universe(inputs, str(tmp_path))
    assert collect_sorted(read_table(spark, f"{tmp_path}/universe")) == [
        (1, "IN1", "BBB.BO", "BBB", "On BSE", "BSE"),
        (2, "IN2", "CCC.NS", "CCC", "On NSE", "NSE"),
        (3, "ZZZ", "ZZZ.NS", "ZZZ", "ZZZ", "NSE"),
    ]


@pytest.mark.parametrize("companies", [{}, {"companies": [(1, "AAA", 0), (2, " ", 1)]}])
def test_falls_back_to_all_nse_symbols_without_companies(
    spark, tmp_path, caplog, companies
):
    inputs = make_inputs(
        spark, tmp_path, nse_map=NSE_LINES, bse_map=BSE_LINES, **companies
    )
    assert collect_sorted(
        write_universe(inputs, str(tmp_path)), "pos", "isin", "ticker", "name"
    ) == [
        (1, "IN1", "AAA.NS", None),
        (2, "IN2", "CCC.NS", "On NSE"),
        (3, "IN2", "DDD.NS", "Same share"),
    ]
    assert "falls back to all NSE listings" in caplog.text


def test_empty_universe_raises_and_writes_nothing(spark, tmp_path):
    with pytest.raises(EmptyUniverseError):
        write_universe(make_inputs(spark, tmp_path, bse_map=BSE_LINES), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_invalid_listing_rows_are_quarantined(spark, tmp_path):
    nse_path = tmp_path / "nse.csv"
    nse_path.write_text(
        "Ticker,ISIN,NAME OF COMPANY\nna,IN1,\n,IN2,No symbol\nABC,nan,No ISIN\n"
    )
    ingest_listing_files(
        spark, str(nse_path), str(tmp_path / "missing.csv"), str(tmp_path)
    )
    valid_df, quarantined_df = (
        read_table(spark, f"{tmp_path}/listings{suffix}")
        for suffix in ("", "_quarantine")
    )
    assert collect_sorted(valid_df) == [("NSE", 1, "NA", "NA.NS", "IN1", None, "valid")]
    assert collect_sorted(quarantined_df, "line_no", "status") == [
        (2, "no_symbol"),
        (3, "no_isin"),
    ]


def test_copy_fundamentals_requires_all_tables(spark, tmp_path):
    tables = {
        "companies": [(1, "AAA", 1)],
        "key_metrics": [(1, "aaa ", 1.0), (2, "X", None)],
    }
    with pytest.raises(InputError, match="annual_profit_loss"):
        copy_fundamentals(make_inputs(spark, tmp_path, **tables), str(tmp_path))
    assert not any(tmp_path.iterdir())

    inputs = make_inputs(spark, tmp_path, **tables, annual_profit_loss=[])
    copy_fundamentals(inputs, str(tmp_path))
    assert collect_sorted(copy_fundamentals(inputs, str(tmp_path))) == [
        ("annual_profit_loss", 0, 0, 0, 0, 0),
        ("companies", 1, 0, 1, 0, 0),
        ("key_metrics", 2, 0, 2, 1, 1),
    ]


def test_connected_components_handles_long_chains_and_hubs(spark, spread_out):
    shuffled_nodes = random.Random(3).sample(range(100, 160), 60)
    edges = [*zip(range(59), range(1, 60)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(250, leaf) for leaf in range(200, 250)]
    edges_df = make_df(
        spark, "high int, low int", [(max(edge), min(edge)) for edge in edges]
    )
    nodes = sorted({node for edge in edges for node in edge} - {0, 100, 200})
    assert collect_sorted(connected_components(edges_df)) == [
        (node, node // 100 * 100) for node in nodes
    ]
