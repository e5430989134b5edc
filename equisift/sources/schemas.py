"""Required schemas for the input tables. Inputs may contain additional columns.

A *symbol* is a bare trading name such as `ABC`; a *ticker* adds the exchange, as in `ABC.NS`.
The listing and fundamentals tables store symbols, although most call the column `ticker`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_DOUBLE = DoubleType()
_LONG = LongType()
_DATE = DateType()
_TIMESTAMP = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


INPUT_SCHEMAS = {
    "nse_map": _struct(
        line_no=_LONG, ticker=_STRING, isin=_STRING, name_of_company=_STRING
    ),
    "bse_map": _struct(
        line_no=_LONG, tckrsymb=_STRING, isin=_STRING, fininstrmnm=_STRING
    ),
    "companies": _struct(row_no=_LONG, ticker=_STRING, data_available=IntegerType()),
    "key_metrics": _struct(row_no=_LONG, ticker=_STRING, market_cap=_DOUBLE),
    "annual_profit_loss": _struct(
        row_no=_LONG,
        ticker=_STRING,
        year_label=_STRING,
        sales_cr=_DOUBLE,
        net_profit_cr=_DOUBLE,
    ),
    "daily_prices": _struct(
        ticker=_STRING, trade_date=_DATE, close_price=_DOUBLE, fetched_at=_TIMESTAMP
    ),
    "price_batches": _struct(
        response_id=_LONG,
        batch_id=_LONG,
        attempt=IntegerType(),
        fetched_at=_TIMESTAMP,
        requested=ArrayType(_STRING),
        error_text=_STRING,
        trade_dates=ArrayType(_DATE),
        frame=ArrayType(
            _struct(ticker=_STRING, heading=_STRING, cells=ArrayType(_DOUBLE))
        ),
    ),
    "factor_returns": _struct(
        week_end=_DATE,
        origin=_STRING,
        mkt_rf=_DOUBLE,
        smb=_DOUBLE,
        hml=_DOUBLE,
        rmw=_DOUBLE,
        cma=_DOUBLE,
        wml=_DOUBLE,
    ),
    "valuation_inputs": _struct(
        quote_id=_LONG,
        ticker=_STRING,
        quoted_at=_TIMESTAMP,
        sector=_STRING,
        industry=_STRING,
        current_price=_DOUBLE,
        eps=_DOUBLE,
        roce=_DOUBLE,
        margin=_DOUBLE,
        debt=_DOUBLE,
        reserves=_DOUBLE,
        assets=_DOUBLE,
    ),
    "snapshot_files": _struct(file_id=_LONG, run_date=_DATE, body=_STRING),
    "exclusions": _struct(symbol=_STRING),
    "dashboard_edits": _struct(
        edit_id=_LONG,
        session_id=_LONG,
        edited_at=_TIMESTAMP,
        kind=_STRING,
        clean_ticker=_STRING,
        marked=BooleanType(),
        sector=_STRING,
    ),
    "corporate_actions": _struct(
        action_id=_LONG,
        ticker=_STRING,
        ex_date=_DATE,
        split_ratio=_DOUBLE,
        dividend=_DOUBLE,
    ),
    "company_filings": _struct(
        filing_id=_LONG,
        symbol=_STRING,
        period_end=_DATE,
        filed_on=_DATE,
        market_cap=_DOUBLE,
        book_value=_DOUBLE,
        assets=_DOUBLE,
        operating_profit=_DOUBLE,
        prior_assets=_DOUBLE,
    ),
}

# Optional partition column for price bars: the first day of the trade date's month.
TRADE_MONTH = "trade_month"

# The key and ordering columns of each table, which must not be null.
NON_NULLABLE_COLUMNS = {
    "nse_map": ("line_no",),
    "bse_map": ("line_no",),
    "companies": ("row_no",),
    "key_metrics": ("row_no",),
    "annual_profit_loss": ("row_no",),
    "daily_prices": ("ticker", "trade_date", "fetched_at"),
    "price_batches": ("response_id", "batch_id", "attempt", "fetched_at", "requested"),
    "factor_returns": ("week_end", "origin"),
    "valuation_inputs": ("quote_id", "ticker", "quoted_at"),
    "snapshot_files": ("file_id", "run_date"),
    "exclusions": ("symbol",),
    "dashboard_edits": ("edit_id", "session_id", "edited_at", "kind"),
    "corporate_actions": ("action_id", "ticker"),
    "company_filings": ("filing_id", "period_end", "filed_on"),
}

# Schema of a published stock record. Field order matches the snapshot format.
STOCK_RECORD_SCHEMA = _struct(
    isin=_STRING,
    ticker=_STRING,
    symbol=_STRING,
    name=_STRING,
    exchange=_STRING,
    expected_sharpe=_DOUBLE,
    expected_return=_DOUBLE,
    current_price=_DOUBLE,
    fair_price=_DOUBLE,
    valuation_upside_pct=_DOUBLE,
    actual_pe=_DOUBLE,
    predicted_pe=_DOUBLE,
    sector=_STRING,
    industry=_STRING,
    market_cap_cr=_DOUBLE,
    revenue_cagr_3yr=_DOUBLE,
    npm_avg_3yr=_DOUBLE,
    price_perf_3yr=_DOUBLE,
)

SNAPSHOT_DOCUMENT_SCHEMA = _struct(
    last_updated=_STRING, stocks=ArrayType(STOCK_RECORD_SCHEMA)
)

SNAPSHOT_LINE_SCHEMA = StructType(
    [
        *_struct(run_date=_DATE, file_id=_LONG, pos=_LONG, last_updated=_STRING),
        *STOCK_RECORD_SCHEMA,
    ]
)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer can recognize as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)
