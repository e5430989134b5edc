"""Date and time expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    date_from_unix_date,
    datediff,
    find_in_set,
    floor,
    greatest,
    lit,
    lower,
    make_date,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from equisift.functions.text import WHITE_SPACE

# English month abbreviations used in fiscal period labels.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_PERIOD_LABEL = rf"(?i)\A(?:(?:{'|'.join(MONTHS)})[{WHITE_SPACE}]+)?[0-9]{{4}}\z"

_FIRST_FRIDAY_OF_EPOCH = 1
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def next_month_start(day: date) -> date:
    """Return the first day of the month following `day`."""
    return (day.replace(day=1) + timedelta(days=32)).replace(day=1)


def week_ending(day: Column | str) -> Column:
    """Return the Friday on or after `day`. Weeks run from Saturday to Friday."""
    return date_add(day, pmod(_FIRST_FRIDAY_OF_EPOCH - unix_date(day), lit(7)))


def weekday_bitmask(day: Column | str) -> Column:
    """Return a bitmask with bit n set, where `day` is n days before its week-ending Friday."""
    return call_function("shiftleft", lit(1), datediff(week_ending(day), day))


def month_number(day: Column | str) -> Column:
    """Return a sequential month index for `day`, so consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by `month_number`."""
    return make_date(floor(month_index / 12), month_index % 12 + 1, lit(1))


def _floor_micros(timestamp: Column | str, unit_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(unit_micros))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = _floor_micros(timestamp, _MICROS_PER_DAY) / _MICROS_PER_DAY
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(timestamp, _MICROS_PER_HOUR))


def fiscal_period_start(column: str) -> Column:
    """Parse a period label such as `Mar 2025` or `2025` into its first day, or null if invalid.

    The whole label must match, so padded labels and partial years such as `Mar 2025 9m` are
    rejected. So is 0001-01-01, which upstream systems use as a sentinel for a missing date.
    """
    label = col(column)
    year = label.substr(-4, 4).try_cast("int")
    parsed_month = find_in_set(lower(label.substr(1, 3)), lit(",".join(MONTHS)))
    month = greatest(parsed_month, lit(1))
    is_valid = label.rlike(_PERIOD_LABEL) & (year * 100 + month > 101)
    return when(is_valid, make_date(year, month, lit(1)))
