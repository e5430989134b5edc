"""Tests for reading CSVs written by Python's csv module, with splits far smaller than the files."""

import csv

import pytest

from equisift.exchanges import NSE
from equisift.sources.csv_files import read_csv
from equisift.sources.listing_csv import read_listing_csv
from tests.support import session_settings

NAMES = [
    "plain",
    "with, a comma",
    'with "quotes"',
    " padded ",
    "भारत",
    "a;b\tc",
    "x" * 3_000,
]


@pytest.fixture(autouse=True)
def small_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        yield


def write(path, names, header=("Ticker", "ISIN", "NAME OF COMPANY"), **dialect):
    rows = [(f"S{n:03}", f"I{n}", names[n % len(names)]) for n in range(140)]
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, **({"lineterminator": "\n"} | dialect)).writerows(
            [header, *rows]
        )
    return rows


@pytest.mark.parametrize(
    "dialect, options",
    [
        ({}, {}),
        ({"lineterminator": "\r\n"}, {}),
        ({"lineterminator": "\r\n", "quoting": csv.QUOTE_ALL}, {}),
        ({"delimiter": ";"}, {"sep": ";"}),
        ({"delimiter": "\t"}, {"delimiter": r"\t"}),
    ],
)
def test_single_line_records_are_read_in_multiple_partitions(
    spark, tmp_path, dialect, options
):
    expected = write(tmp_path / "rows.csv", NAMES, **dialect)
    df = read_csv(spark, str(tmp_path / "rows.csv"), options)
    assert df.rdd.getNumPartitions() > 5
    assert sorted(map(tuple, df.collect())) == expected


def test_multiline_value_disables_file_splitting(spark, tmp_path):
    expected = write(tmp_path / "rows.csv", [*NAMES * 15, 'two\nlines, and "quotes"'])
    df = read_csv(spark, str(tmp_path / "rows.csv"))
    assert df.rdd.getNumPartitions() == 1
    assert list(map(tuple, df.collect())) == expected


def test_detects_multiline_value_despite_unescaped_quotes(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('a,b,c\n5" pipe,"x\ny",6" pipe\n')
    df = read_csv(spark, str(tmp_path / "rows.csv"))
    assert list(map(tuple, df.collect())) == [('5" pipe', "x\ny", '6" pipe')]


@pytest.mark.parametrize(
    "content",
    [
        b"\xef\xbb\xbfa,b\n1,2\n",
        b"\na,b\n\n1,2",
        b"a,b\n \n1,\n",
        b'a,b\na,b\n#1,"x\ry"\n',
        b"",
    ],
)
def test_default_read_matches_multiline_read(spark, tmp_path, content):
    (tmp_path / "rows.csv").write_bytes(content)
    multiline_df, default_df = (
        read_csv(spark, str(tmp_path), options)
        for options in ({"multiLine": "true"}, {})
    )
    assert (default_df.columns, default_df.collect()) == (
        multiline_df.columns,
        multiline_df.collect(),
    )


def test_explicit_multiline_option_overrides_detection(spark, tmp_path):
    write(tmp_path / "rows.csv", NAMES)
    multiline_df, split_df = (
        read_csv(spark, str(tmp_path), {"multiLine": value})
        for value in ("true", "false")
    )
    assert multiline_df.rdd.getNumPartitions() == 1 < split_df.rdd.getNumPartitions()


def test_listing_preserves_line_order_across_splits_and_files(spark, tmp_path):
    expected = write(tmp_path / "a.csv", NAMES) + write(tmp_path / "b.csv", NAMES[::-1])
    listing_df = read_listing_csv(spark, str(tmp_path), NSE).orderBy("line_no")
    columns = {header: column for column, header in NSE.csv_headers}
    actual_df = listing_df.select(
        "line_no", columns["Ticker"], columns["ISIN"], columns["NAME OF COMPANY"]
    )
    assert list(map(tuple, actual_df.collect())) == [
        (n, *row) for n, row in enumerate(expected, 1)
    ]


def test_listing_accepts_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"Ticker,ISIN,NAME OF COMPANY\r\nA,I1,a\nB,I2,b\r\nC,I3,c\n"
    )
    assert read_listing_csv(spark, str(tmp_path), NSE).count() == 3
