"""Find comparable companies to use as a cross-check on a predicted fair P/E."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide, when

from equisift.operators import valuation
from equisift.operators.valuation import OPERATING_METRICS
from equisift.toolkit.neighbours import find_nearest_neighbours
from equisift.toolkit.ranking import add_group_row_number
from equisift.toolkit.scratch import checkpoint
from equisift.toolkit.skew import salted_join

N_PEERS = 5


def rank_operating_metrics(imputed: DataFrame) -> DataFrame:
    """Return each ticker's rank per operating metric: the number of tickers with a smaller value."""
    unpivoted = imputed.unpivot("ticker", list(OPERATING_METRICS), "metric", "value")
    numbered = checkpoint(
        add_group_row_number(unpivoted, ["metric"], ["value", "ticker"], "number")
    )
    value_ranks = numbered.groupBy("metric", "value").agg(
        (F.min("number") - 1).alias("place")
    )
    ranked = salted_join(
        numbered, value_ranks, ["metric", "value"], spread_by=["ticker"]
    )
    rank_columns = [
        F.max(when(col("metric") == name, col("place"))) for name in OPERATING_METRICS
    ]
    return (
        ranked.groupBy("ticker").agg(*rank_columns).toDF("ticker", *OPERATING_METRICS)
    )


def find_comparable_companies(market: DataFrame, n_peers: int = N_PEERS) -> DataFrame:
    """Find each ticker's nearest neighbours among the other tickers in its sector that have a P/E.

    Companies are compared by their operating metric ranks, which makes the result insensitive to
    units and outliers. Missing metrics are imputed with the median. `distance` is the Euclidean
    distance divided by the number of tickers.
    """
    imputed = valuation.impute_metrics(
        market, valuation.compute_imputation_values(market)
    )
    quotes = market.select("ticker", "sector", "actual_pe")
    stocks = checkpoint(quotes.join(rank_operating_metrics(imputed), "ticker"))
    peers = valuation.filter_profitable(stocks)
    return find_nearest_neighbours(
        stocks, peers, "sector", "ticker", OPERATING_METRICS, n_peers
    ).select(
        "ticker",
        "sector",
        col("rank").cast("int").alias("peer_rank"),
        col("neighbour.ticker").alias("peer_ticker"),
        try_divide(sqrt("squared_distance"), lit(stocks.count())).alias("distance"),
        col("neighbour.actual_pe").alias("peer_pe"),
    )
