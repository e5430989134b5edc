"""NSE and BSE exchange definitions and their listing file schemas."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Exchange:
    """An exchange's code, ticker suffix, and listing table and column names."""

    code: str
    suffix: str
    table: str
    symbol_column: str
    name_column: str
    csv_headers: tuple[tuple[str, str], ...]


# `csv_headers` holds (column name, CSV header) pairs in the column order of the exchange's file.
NSE = Exchange(
    code="NSE",
    suffix=".NS",
    table="nse_map",
    symbol_column="ticker",
    name_column="name_of_company",
    csv_headers=(
        ("ticker", "Ticker"),
        ("isin", "ISIN"),
        ("name_of_company", "NAME OF COMPANY"),
    ),
)
BSE = Exchange(
    code="BSE",
    suffix=".BO",
    table="bse_map",
    symbol_column="tckrsymb",
    name_column="fininstrmnm",
    csv_headers=(
        ("isin", "ISIN"),
        ("fininstrmnm", "FinInstrmNm"),
        ("tckrsymb", "TckrSymb"),
    ),
)

EXCHANGES = (NSE, BSE)
