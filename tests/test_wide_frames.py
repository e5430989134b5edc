"""Tests for reading the provider's price frames as wide and flat tables. All prices are synthetic."""

from datetime import date

import pandas as pd
import pytest

from equisift import InputError, Inputs, Source
from equisift.cli import main
from equisift.operators.downloads import extract_downloaded_closes
from equisift.plans.prices import ingest_frames
from equisift.sources.frame_files import parse_frame
from equisift.sources.tables import read_table
from equisift.sources.wide_frames import read_frame_files, unpivot_closes
from tests.support import (
    INF,
    NAN,
    utc_timestamp,
    get_executed_plan,
    make_df,
    collect_sorted,
    session_settings,
)

DAYS = [date(2026, 1, 5), date(2026, 1, 6), date(2026, 1, 6), date(2026, 1, 7)]
COLUMNS = {
    ("ABC.NS", "Open"): [9.0, 9.0, 9.0, 9.0],
    ("ABC.NS", "Adj Close"): [8.0, 8.0, 8.0, 8.0],
    ("ABC.NS", "Close"): [0.1 + 0.2, 3.0, 2.0, NAN],
    ("ABC.NS", "Close_raw"): [7.0, 7.0, 7.0, 7.0],
    ('M&M, "it\'s" `x`\n.BO', "CLOSE*"): [INF, 0.0, NAN, 1e-9],
    ("NOCLOSE.NS", "Adj Close"): [6.0, 6.0, 6.0, 6.0],
    ("EMPTY.NS", "close"): [NAN, NAN, NAN, NAN],
}
CLOSE_COLUMNS = "ticker", "trade_date", "close_price"


def make_wide_frame():
    pdf = pd.DataFrame(COLUMNS, index=pd.DatetimeIndex(DAYS, name="Date").as_unit("us"))
    return pdf.rename_axis(columns=["Ticker", "Price"])


@pytest.fixture(scope="module")
def nested_rows(spark):
    columns = [(*label, values) for label, values in COLUMNS.items()]
    response = (
        1,
        1,
        1,
        utc_timestamp(DAYS[-1]),
        [ticker for ticker, _ in COLUMNS],
        None,
        DAYS,
        columns,
    )
    rows = collect_sorted(
        extract_downloaded_closes(make_df(spark, "price_batches", [response])),
        *CLOSE_COLUMNS,
    )
    assert len(rows) == 4
    return rows


def response_path(base_dir, response_id, filename):
    (base_dir / f"response_id={response_id}").mkdir(parents=True, exist_ok=True)
    return base_dir / f"response_id={response_id}" / filename


def test_wide_table_matches_nested_format_and_scans_only_close_columns(
    spark, tmp_path, nested_rows
):
    make_wide_frame().to_parquet(tmp_path / "panel.parquet")
    sources = {"daily_prices": Source(f"{tmp_path}/panel.parquet", "wide")}
    bars_df = Inputs(spark, "unused", sources).read("daily_prices")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        read_schema = get_executed_plan(bars_df).partition("ReadSchema")[2]
    assert collect_sorted(bars_df, *CLOSE_COLUMNS) == nested_rows
    assert (
        "CLOSE*" in read_schema
        and "Adj Close" not in read_schema
        and "Open" not in read_schema
    )


def test_flat_table_requires_ticker_and_date_column(spark, nested_rows):
    flat_df = spark.createDataFrame(make_wide_frame()["ABC.NS"].reset_index())
    assert (
        collect_sorted(unpivot_closes(flat_df, "ABC.NS"), *CLOSE_COLUMNS)
        == nested_rows[:2]
    )
    assert unpivot_closes(flat_df.select("Date", "Open"), "ABC.NS").count() == 0
    with pytest.raises(InputError, match="ticker is not given"):
        unpivot_closes(flat_df)
    with pytest.raises(InputError, match="no column of dates"):
        unpivot_closes(flat_df.drop("Date"), "ABC.NS")


def test_unpivots_panel_with_1000_tickers(spark, tmp_path):
    panel = {
        (f"T{i}.NS", field): [i, i + 0.5]
        for i in range(1000)
        for field in ("Open", "Close")
    }
    pd.DataFrame(panel, index=pd.Index(DAYS[:2], name="Date")).to_parquet(
        tmp_path / "panel"
    )
    inputs = Inputs(
        spark, "unused", {"daily_prices": Source(f"{tmp_path}/panel", "wide")}
    )
    expected = [
        (f"T{i}.NS", DAYS[day], i + day / 2) for i in range(1000) for day in (0, 1)
    ]
    assert collect_sorted(inputs.read("daily_prices"), *CLOSE_COLUMNS) == sorted(
        expected
    )


def test_reads_mixed_file_formats_and_layouts(spark, tmp_path, nested_rows):
    make_wide_frame().tz_localize("Asia/Tokyo").to_parquet(
        response_path(tmp_path, 1, "wide.parquet")
    )
    make_wide_frame().to_csv(response_path(tmp_path, 2, "wide.csv"))
    make_wide_frame().swaplevel(axis=1).to_csv(
        response_path(tmp_path, 3, "by_heading.csv")
    )
    make_wide_frame()["ABC.NS"].to_parquet(response_path(tmp_path, 4, "flat.parquet"))
    make_wide_frame()["ABC.NS"].to_csv(
        response_path(tmp_path, 5, "flat.csv"), lineterminator="\r\n"
    )
    tickers_df = make_df(
        spark, "response_id long, ticker string", [(4, "ABC.NS"), (5, "ABC.NS")] * 2
    )
    assert collect_sorted(
        read_frame_files(spark, str(tmp_path), tickers_df),
        "response_id",
        *CLOSE_COLUMNS,
    ) == [
        *((response_id, *row) for response_id in (1, 2, 3) for row in nested_rows),
        *((response_id, *row) for response_id in (4, 5) for row in nested_rows[:2]),
    ]


def test_parse_frame_keeps_first_duplicate_column_and_pads_short_rows():
    parsed = parse_frame(
        b"Ticker,A,a,A\nPrice,Close,Close,Close\n2026-01-05,1,2,3\n2026-01-06,4\n"
    )
    assert parsed["closes"] == [("A", "Close", ["1", "4"]), ("a", "Close", ["2", None])]


# Intentionally corrupt file contents.
@pytest.mark.parametrize(
    "content", [b"", b"PAR1 cut", b"\xff", b'Date,"Close', b"Ticker,A\nPrice"]
)
def test_parse_frame_reports_corrupt_file_without_raising(content):
    assert parse_frame(content).keys() == {"problem"}


@pytest.mark.parametrize("tickers", [[], [(2, "ONE.NS"), (2, "OTHER.NS")]])
def test_ingest_fails_on_flat_file_with_missing_or_ambiguous_ticker(
    spark, tmp_path, tickers
):
    make_wide_frame().to_csv(response_path(tmp_path / "frames", 1, "wide.csv"))
    make_wide_frame()["NOCLOSE.NS"].to_csv(
        response_path(tmp_path / "frames", 2, "flat.csv")
    )
    tickers_df = make_df(spark, "response_id long, ticker string", tickers)
    with pytest.raises(
        InputError, match="1 price frames.*flat.csv.*ticker is not given"
    ):
        ingest_frames(spark, f"{tmp_path}/frames", f"{tmp_path}/out", tickers_df)
    assert not (tmp_path / "out").exists()


def test_incremental_ingest_adds_only_new_responses(spark, tmp_path, nested_rows):
    command = f"ingest-frames --frames {tmp_path}/frames --inputs {tmp_path} --output {tmp_path}"
    for response_id in (1, 2):
        make_wide_frame().to_csv(
            response_path(tmp_path / "frames", response_id, "wide.csv")
        )
        assert main(command.split(), spark) == 0
        assert read_table(spark, f"{tmp_path}/frame_closes").count() == 4 * response_id
    assert (
        collect_sorted(read_table(spark, f"{tmp_path}/price_history"), *CLOSE_COLUMNS)
        == nested_rows
    )
