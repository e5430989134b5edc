"""Locale-independent number formats for the report. Ties are rounded away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, when

# Format strings for ratios, percentages, share prices and amounts in crore.
RATIO_FORMAT = "%.2f"
PERCENT_FORMAT = "%.1f%%"
RUPEES_FORMAT = "₹%.2f"
WHOLE_RUPEES_FORMAT = "₹%,.0f"


def format_numeric(column: str, pattern: str) -> Column:
    """Format a numeric column using one of the patterns above, preserving nulls."""
    value = col(column)
    # Adding 0.0 normalizes negative zero, which would otherwise print with a minus sign.
    return when(value.isNotNull(), format_string(pattern, value + 0.0))
