"""Metrics collected with `DataFrame.observe`, avoiding an extra pass over the data."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ObservedMetrics:
    """Named aggregates over observed DataFrames. Read them only after an action computes all rows.

    Metrics from a job's final stage are counted exactly once. An earlier stage that is retried
    after executor loss may double-count, so base decisions only on final-stage metrics.
    """

    def __init__(self, parent: ObservedMetrics | None = None) -> None:
        self._readers: dict[str, Callable[[], dict]] = (
            dict(parent._readers) if parent else {}
        )

    def watch(
        self, df: DataFrame, count: str | None = None, **aggregates: Column
    ) -> DataFrame:
        """Return `df` with an observation attached, which the first action on it populates.

        Records `aggregates` and, if `count` is given, the row count under that name.
        """
        if count:
            aggregates[count] = F.count("*")
        observation = Observation()
        columns = [expr.alias(name) for name, expr in aggregates.items()]

        @cache
        def read_metrics() -> dict:
            try:
                return observation.get
            except Py4JJavaError:
                # Spark may optimise the observation away, e.g. in a join with an empty table.
                return df.agg(*columns).first().asDict()

        self._readers.update(dict.fromkeys(aggregates, read_metrics))
        return df.observe(observation, *columns)

    def __getitem__(self, name: str) -> Any:
        return self._readers[name]()[name]
