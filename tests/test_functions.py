"""Test column expressions against hand-computed values."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from equisift import ScreenConfig
from equisift.functions import dates, formats, numbers, text
from tests.support import INF, NAN, make_df


def assert_expression_results(spark, data_type, expression, cases):
    df = make_df(spark, f"value {data_type}", [(value,) for value, _ in cases])
    results = df.select(expression("value")).toArrow().column(0).to_pylist()
    assert results == [expected for _, expected in cases]


def test_clean_symbol_trims_unicode_whitespace_and_keeps_inner_spaces(spark):
    cases = [
        (" abc\t", "ABC"),
        ("\xa0a b\u3000\n", "A B"),
        ("na", "NA"),
        (" ", None),
        (None, None),
    ]
    assert_expression_results(spark, "string", text.clean_symbol, cases)


def test_clean_isin_nulls_placeholders_case_sensitively(spark):
    cases = [
        (" IN1 ", "IN1"),
        ("NA", None),
        (" N/A", None),
        ("nan", None),
        ("NAN", "NAN"),
        ("", None),
    ]
    assert_expression_results(spark, "string", text.clean_isin, cases)


def test_fiscal_period_start_requires_full_label_match(spark):
    march = date(2025, 3, 1)
    valid_cases = [
        ("Mar 2025", march),
        ("mAR \t2025", march),
        ("2025", date(2025, 1, 1)),
    ]
    invalid_labels = [
        "TTM",
        "March 2025",
        "Mar 2025 9m",
        " 2025",
        "2025\n",
        "25",
        "0001",
        "Jan 0001",
        None,
    ]
    cases = (
        valid_cases
        + [("Feb 0001", date(1, 2, 1))]
        + [(label, None) for label in invalid_labels]
    )
    assert_expression_results(spark, "string", dates.fiscal_period_start, cases)


def test_week_ending_maps_weekend_to_next_friday(spark):
    cases = [
        (date(2024, 1, 5), date(2024, 1, 5)),
        (date(2024, 1, 6), date(2024, 1, 12)),
        (date(1969, 12, 25), date(1969, 12, 26)),
    ]
    assert_expression_results(spark, "date", dates.week_ending, cases)


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    end_of_day = datetime(2026, 1, 5, 23, 59, 59, 999999, tzinfo=UTC)
    assert_expression_results(
        spark, "timestamp", dates.utc_date, [(end_of_day, date(2026, 1, 5))]
    )
    assert_expression_results(
        spark,
        "timestamp",
        dates.utc_hour,
        [(end_of_day, datetime(2026, 1, 5, 23, tzinfo=UTC))],
    )


def test_month_start_converts_month_number_to_first_day(spark):
    cases = [
        (date(2025, 12, 31), date(2026, 1, 1)),
        (date(2025, 11, 1), date(2025, 12, 1)),
    ]
    assert_expression_results(
        spark, "date", lambda day: dates.month_start(dates.month_number(day) + 1), cases
    )


def test_exceeds_is_strict_and_false_for_nan(spark):
    cases = [(1.0, False), (1.01, True), (INF, True), (NAN, False), (None, False)]
    assert_expression_results(
        spark, "double", lambda value: numbers.exceeds(value, 1.0), cases
    )


def test_percent_above_requires_positive_base(spark):
    cases = [(100.0, 50.0), (0.0, None), (-1.0, None), (None, None)]
    assert_expression_results(
        spark, "double", lambda base: numbers.percent_above(lit(150.0), base), cases
    )


@pytest.mark.parametrize(
    ("pattern", "cases"),
    [
        (
            formats.RATIO_FORMAT,
            [(1.005, "1.01"), (2.0, "2.00"), (1e-9, "0.00"), (None, None)],
        ),
        (
            formats.PERCENT_FORMAT,
            [(0.25, "0.3%"), (-2.45, "-2.5%"), (-0.01, "-0.0%"), (-0.0, "0.0%")],
        ),
        (
            formats.RUPEES_FORMAT,
            [(1234.5, "₹1234.50"), (-3.0, "₹-3.00"), (1e10, "₹10000000000.00")],
        ),
        (
            formats.WHOLE_RUPEES_FORMAT,
            [(999.5, "₹1,000"), (0.4, "₹0"), (-1234567.5, "₹-1,234,568")],
        ),
    ],
)
def test_format_numeric_rounds_half_away_from_zero(spark, pattern, cases):
    assert_expression_results(
        spark, "double", lambda value: formats.format_numeric(value, pattern), cases
    )


def test_lookback_ends_day_before_run_date():
    config = ScreenConfig(date(2026, 1, 1))
    assert (config.first_day, config.last_day) == (date(2016, 1, 4), date(2025, 12, 31))


@pytest.mark.parametrize("factors", [(), ("mkt_rf", "mkt_rf"), ("luck",)])
def test_config_rejects_empty_duplicate_or_unknown_factors(factors):
    with pytest.raises(ValueError):
        ScreenConfig(date(2026, 1, 1), factors=factors)
