"""Tests for the ranking and skew-join utilities against plain Python and standard Spark joins."""

import random
import statistics
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from equisift.toolkit import skew
from equisift.toolkit.ranking import (
    medians,
    add_global_row_number,
    add_group_row_number,
    top_n_per_group,
)
from equisift.toolkit.skew import salted_join, tiled_join
from tests.support import get_executed_plan, make_df, collect_sorted, session_settings

pytestmark = pytest.mark.usefixtures("spread_out")

SCHEMA = "id long, key string, value double"

rng = random.Random(1)
ROWS = [
    (
        n,
        rng.choice(["hot"] * 6 + list("abcd")),
        rng.choice([7.0, 7.0, None, rng.random() * 10]),
    )
    for n in range(300)
]


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    numbered_df = add_global_row_number(
        make_df(spark, SCHEMA, ROWS), [desc("key"), "id"], "n"
    )
    expected = sorted(ROWS, key=lambda row: row[1], reverse=True)
    assert collect_sorted(numbered_df, "n", "id") == [
        (n, row[0]) for n, row in enumerate(expected, 1)
    ]


def test_global_row_number_handles_empty_input(spark):
    assert (
        add_global_row_number(make_df(spark, SCHEMA, []), ["id"], "n").collect() == []
    )


def test_group_row_numbers_are_consecutive_across_range_partitions(spark):
    numbered_df = add_group_row_number(
        make_df(spark, SCHEMA, ROWS), ["key"], ["id"], "n", "size"
    )
    group_sizes = Counter(key for _, key, _ in ROWS)
    expected = [
        (
            n,
            sum(other_key == key for _, other_key, _ in ROWS[: n + 1]),
            group_sizes[key],
        )
        for n, key, _ in ROWS
    ]
    assert collect_sorted(numbered_df, "id", "n", "size") == expected


def test_medians_are_exact_and_skip_nulls(spark):
    rows = [*ROWS, (300, "pair", 1.0), (301, "pair", 2.0), (302, "nothing", None)]
    values_by_key = {}
    for _, key, value in rows:
        if value is not None:
            values_by_key.setdefault(key, []).append(value)
    result_df = medians(make_df(spark, SCHEMA, rows), ["key"], ["value"], row_key="id")
    assert dict(result_df.collect()) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(make_df(spark, SCHEMA, ROWS), ["key"], ["id"], 2)
    hot_ids = [n for n, key, _ in ROWS if key == "hot"]
    assert collect_sorted(top_df.filter("key = 'hot'"), "row_rank", "id") == [
        (1, hot_ids[0]),
        (2, hot_ids[1]),
    ]
    assert "2, Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, how):
    df = make_df(spark, SCHEMA, [*ROWS, (300, None, 1.0), (301, "rare", 1.0)])
    labels = [("hot", 1), ("hot", 2), ("a", 3), ("rare", 4), ("unused", 5), (None, 6)]
    lookup_df = make_df(spark, "key string, label int", labels)
    joined_df = salted_join(df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))


def test_salted_join_splits_hot_keys_beyond_broadcast_limit(spark):
    df = spark.range(600).selectExpr("id", "id % 3 as key")
    lookup_df = spark.range(4).toDF("key")
    with mock.patch.object(skew, "BROADCAST_HOT_KEYS", 1):
        joined_df = salted_join(df, lookup_df, ["key"], spread_by=["id"])
    rows = collect_sorted(
        joined_df.withColumn("task", spark_partition_id()), "id", "key", "task"
    )
    assert [row[:2] for row in rows] == [(n, n % 3) for n in range(600)]
    assert len({row[1:] for row in rows}) == 9


def test_tiled_join_matches_standard_join(spark):
    left_df = make_df(spark, SCHEMA, ROWS[:40]).select("key", "id")
    right_df = make_df(spark, SCHEMA, ROWS[30:50] * 2).select("key", "value")
    assert collect_sorted(tiled_join(left_df, right_df, ["key"])) == collect_sorted(
        left_df.join(right_df, "key")
    )


def test_tiled_join_partitions_are_not_coalesced_for_small_inputs(spark):
    df = spark.range(40).selectExpr("id", "if(id >= 0, 'hot', 'cold') as key")
    typical_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": "8",
    }
    with session_settings(spark, typical_settings):
        pairs_df = tiled_join(df, df.withColumnRenamed("id", "other"), ["key"])
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in pairs_df.select(spark_partition_id()).collect()
        )
    assert sum(partition_sizes.values()) == 1600 and max(partition_sizes.values()) < 400


@pytest.mark.parametrize("key", ["'hot'", "cast(null as string)"])
def test_salted_join_distributes_single_hot_key_across_partitions(spark, key):
    df = spark.range(400).selectExpr("id", f"if(id >= 0, {key}, 'cold') as key")
    lookup_df = make_df(spark, "key string, label int", [("hot", 1)])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        joined_df = salted_join(df, lookup_df, ["key"], spread_by=["id"], how="left")
        partition_sizes = Counter(
            partition_id
            for _, partition_id in joined_df.select(
                "label", spark_partition_id()
            ).collect()
        )
    assert sum(partition_sizes.values()) == 400 and max(partition_sizes.values()) < 100
