"""String normalization for symbols, ISINs and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, upper, when

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder values that the listing files use for a missing ISIN.
MISSING_ISINS = ("", "NA", "N/A", "nan")


def strip(text: Column | str) -> Column:
    """Strip surrounding whitespace, including the tabs and non-breaking spaces `trim` ignores."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def clean_symbol(text: Column | str) -> Column:
    """Strip and uppercase a symbol, returning null if it is blank. `NA` is a valid symbol."""
    return empty_to_null(upper(strip(text)))


def clean_isin(text: Column | str) -> Column:
    """Strip an ISIN, returning null if it is a missing-value placeholder."""
    isin = strip(text)
    return when(~isin.isin(*MISSING_ISINS), isin)
