"""Predefined queries, each a function of a Spark session and a directory of input tables.

Each query also accepts a `config` (default: `CONFIG`) and `sources` to override individual inputs.
Queries that persist results write to a new scratch directory; use `equisift.plans` to choose the
output location.

A `.sql` file next to a query holds the equivalent DuckDB SQL; the tests compare the two results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from equisift.config import ScreenConfig
from equisift.plans.screen import Screen
from equisift.sources.inputs import Inputs, Source

CONFIG = ScreenConfig(run_date=date(2026, 1, 1))

Query = Callable[..., DataFrame]


def query(build: Callable[..., DataFrame]) -> Query:
    """Wrap a function of a `Screen` to take a session and a directory, forwarding extra kwargs."""

    def wrapper(
        spark: SparkSession,
        sf_dir: str,
        config: ScreenConfig = CONFIG,
        sources: Mapping[str, Source | DataFrame] | None = None,
        **kwargs: object,
    ) -> DataFrame:
        return build(Screen(Inputs(spark, sf_dir, sources), config), **kwargs)

    for attribute in ("__module__", "__name__", "__qualname__", "__doc__"):
        setattr(wrapper, attribute, getattr(build, attribute))
    return wrapper
