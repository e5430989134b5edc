"""Tests for nearest-neighbour search against brute force, and attribution with known exposures."""

from dataclasses import replace
from datetime import date, timedelta
from random import Random
from unittest import mock

import numpy as np
import pytest

from equisift.operators.attribution import attribute_returns
from equisift.queries import CONFIG
from equisift.queries.archive import pick_return_attribution
from equisift.queries.valuation import comparable_companies
from equisift.toolkit import neighbours
from equisift.toolkit.neighbours import find_nearest_neighbours
from tests.support import make_df, collect_sorted

AXES = ["x", "y", "z"]
POINTS_SCHEMA = "id long, team string, is_candidate boolean, x long, y long, z long"


def search(spark, rows, k):
    points_df = make_df(spark, POINTS_SCHEMA, rows)
    neighbours_df = find_nearest_neighbours(
        points_df, points_df.filter("is_candidate"), "team", "id", AXES, k
    )
    return collect_sorted(
        neighbours_df, "id", "rank", "squared_distance", "neighbour.id"
    )


def brute_force_neighbours(rows, k):
    ids, teams, is_candidate, *axes = map(np.array, zip(*rows))
    results = []
    for point_id, team, _, *point in rows:
        mask = is_candidate & (teams == team) & (ids != point_id)
        sq_distances = sum(
            (axis[mask] - value) ** 2 for axis, value in zip(axes, point)
        )
        nearest = np.lexsort((ids[mask], sq_distances))[:k]
        results += [
            (point_id, rank, sq_distances[i], ids[mask][i])
            for rank, i in enumerate(nearest, start=1)
        ]
    return results


def test_neighbours_match_brute_force_with_ties_skew_and_small_groups(
    spark, spread_out
):
    rng = Random(2)
    random_points = [
        ("big", rng.random() < 0.7, *rng.choices(range(7), k=3)) for _ in range(200)
    ]
    duplicate_points = [("big", n % 2 == 0, 3, 3, 3) for n in range(100)]
    small_groups = [
        ("pair", True, 0, 0, 0),
        ("pair", False, 9, 9, 9),
        ("nobody", False, 1, 1, 1),
    ]
    outlier = [("big", False, 10**9, 0, 10**9)]
    rows = [
        (n, *row)
        for n, row in enumerate(
            random_points + duplicate_points + small_groups + outlier
        )
    ]
    with mock.patch.object(neighbours, "FAN_OUT", 6):
        assert search(spark, rows, 5) == brute_force_neighbours(rows, 5)


def test_neighbour_search_prunes_most_pairs_in_large_group(spark):
    rng, pair_counts = Random(4), []
    rows = [(n, "all", True, *rng.choices(range(6000), k=3)) for n in range(6000)]

    def look_up_spy(*args, original_look_up=neighbours.look_up):
        pairs_df = original_look_up(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    with mock.patch.object(neighbours, "look_up", look_up_spy):
        assert search(spark, rows, 3) == brute_force_neighbours(rows, 3)
    assert sum(pair_counts) < 0.08 * len(rows) ** 2


def test_neighbour_search_handles_empty_input(spark):
    assert search(spark, [], 5) == []


def test_attribution_uses_betas_estimated_before_run_date(spark):
    config = replace(CONFIG, factors=("mkt_rf",), risk_free_rate=0.0)
    rng = Random(1)
    fridays = [date(2025, 1, 3) + timedelta(weeks=n) for n in range(20)]
    market_returns = [rng.uniform(-0.05, 0.05) for _ in fridays]
    # Market beta of 2 for ten weeks, then a constant 1% weekly return independent of the market.
    stock_returns = [2 * market_returns[n] if n < 10 else 0.01 for n in range(20)]
    run_dates = [
        fridays[1],
        fridays[9] + timedelta(1),
        fridays[13] - timedelta(5),
        fridays[19],
    ]
    result_df = attribute_returns(
        make_df(
            spark,
            "run_date date, ticker string",
            [(run_dates[n], "A") for n in (0, 1, 3)],
        ),
        run_dates,
        make_df(
            spark,
            "ticker string, week_end date, ret double",
            zip("A" * 20, fridays, stock_returns),
        ),
        make_df(spark, "week_end date, mkt_rf double", zip(fridays, market_returns)),
        config,
    )
    ((*pick, total_return, market_contribution, residual),) = collect_sorted(result_df)
    assert pick == [run_dates[1], "A", 10, 4]
    assert (total_return, market_contribution) == pytest.approx(
        (0.04, 2 * sum(market_returns[10:14]))
    )
    assert residual == pytest.approx(total_return - market_contribution)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (comparable_companies, "valuation_inputs"),
        (pick_return_attribution, "snapshot_files"),
    ],
)
def test_query_returns_no_rows_for_empty_input(spark, awkward_dir, query, table):
    assert (
        query(spark, awkward_dir, sources={table: make_df(spark, table, [])}).collect()
        == []
    )
