"""Tests for input schema validation, exchange listing files, result tables and scratch storage."""

from pathlib import Path
from unittest import mock

import pytest

from equisift import EquisiftError, InputError, Inputs, Source
from equisift.exchanges import BSE, NSE
from equisift.sources.listing_csv import read_listing_csv, write_listing_csv
from equisift.sources.schemas import INPUT_SCHEMAS
from equisift.sources.tables import Table, list_superseded_versions
from equisift.toolkit import files, scratch
from tests.support import make_df, collect_sorted, stopped_before_commit

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.parametrize(
    ("schema", "message"),
    [
        ("row_no long, ticker string", "key_metrics.market_cap is missing"),
        (
            "row_no long, ticker string, market_cap string",
            "market_cap is string, not double",
        ),
    ],
)
def test_missing_or_mistyped_column_raises_input_error(spark, schema, message):
    inputs = Inputs(spark, "unused", {"key_metrics": make_df(spark, schema, [])})
    with pytest.raises(InputError, match=message):
        inputs.read("key_metrics")


def test_schema_validation_checks_nested_fields(spark):
    schema = (
        INPUT_SCHEMAS["price_batches"].simpleString().replace("heading:string,", "")
    )
    inputs = Inputs(spark, "unused", {"price_batches": make_df(spark, schema, [])})
    with pytest.raises(InputError, match="price_batches.frame.heading is missing"):
        inputs.read("price_batches")


def test_missing_table_raises_unless_optional(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path))
    assert inputs.read_or_empty("bse_map").collect() == []
    with pytest.raises(InputError, match="daily_prices does not exist"):
        inputs.check(["daily_prices"], optional=["bse_map"])


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_columns_are_resolved_by_name_in_every_format(spark, tmp_path, file_format):
    path = str(tmp_path / "metrics")
    source_df = make_df(
        spark,
        "market_cap int, note string, ticker string, row_no int",
        [(5, "x", "NA", 1)],
    )
    source_df.write.format(file_format).option("header", "true").save(path)
    result_df = Inputs(
        spark, "unused", {"key_metrics": Source(path, file_format)}
    ).read("key_metrics")
    assert result_df.schema == INPUT_SCHEMAS["key_metrics"]
    assert collect_sorted(result_df) == [(1, "NA", 5.0)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_preserves_quotes_and_newlines_and_reports_malformed_values(
    spark, tmp_path, caplog, line_end
):
    def read_csv_lines(*lines):
        path = tmp_path / f"{len(lines)}.csv"
        path.write_bytes(
            line_end.join(["row_no,ticker,market_cap", *lines, ""]).encode()
        )
        sources = {"key_metrics": Source(str(path), "csv")}
        return collect_sorted(Inputs(spark, "unused", sources).read("key_metrics"))

    lines = ['1,"one\n""two"" \\",5', '2,B,"1,200"', "3,C,"]
    assert read_csv_lines(*lines) == [
        (1, 'one\n"two" \\', 5.0),
        (2, "B", None),
        (3, "C", None),
    ]
    assert "1 values of key_metrics.market_cap do not parse" in caplog.text
    with pytest.raises(
        InputError, match="key_metrics.row_no is missing or unreadable in 1 rows"
    ):
        read_csv_lines("first,A,5")


def test_listing_csv_round_trip(spark, tmp_path):
    names = [
        'a, "b"',
        "back\\slash\\",
        '\\"',
        "one\ntwo\r\nthree\r.",
        " कंपनी ",
        "#",
        "x" * 5000,
        None,
    ]
    rows = [(n, "NA", "IN1", name) for n, name in enumerate(names)]
    write_listing_csv(make_df(spark, "bse_map", rows), BSE, str(tmp_path / "bse"))
    assert collect_sorted(read_listing_csv(spark, str(tmp_path / "bse"), BSE)) == rows


def test_listing_csv_maps_columns_by_header_and_numbers_rows_in_file_order(
    spark, tmp_path
):
    path = tmp_path / "nse.csv"
    lines = [
        "\ufeffISIN, FACE.VALUE,Ticker,NAME OF COMPANY",
        'IN2,1,ZED,"Zed, Ltd"',
        "IN1,5,ABC,Abc",
        "",
    ]
    path.write_bytes("\r\n".join(lines).encode())
    rows = collect_sorted(
        Inputs(spark, "unused", {"nse_map": Source(str(path), "csv")}).read("nse_map")
    )
    assert [(*row[:3], row[3].strip()) for row in rows] == [
        (1, "ZED", "IN2", "Zed, Ltd"),
        (2, "ABC", "IN1", "Abc"),
    ]


def test_listing_csv_allows_missing_file_but_rejects_missing_header(spark, tmp_path):
    path = tmp_path / "nse.csv"
    assert read_listing_csv(spark, str(path), NSE).collect() == []
    path.write_text("Ticker,NAME OF COMPANY\nABC,Abc\n")
    with pytest.raises(InputError, match="lacks the NSE header ISIN"):
        read_listing_csv(spark, str(path), NSE)


def test_interrupted_write_or_row_count_mismatch_keeps_previous_version(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("old", 1)]))
    new_df = make_df(spark, KEY_VALUE_SCHEMA, [("new", 2)])
    with stopped_before_commit(), pytest.raises(OSError):
        table.replace(new_df)
    with pytest.raises(EquisiftError, match="has 1 rows, not 2"):
        table.replace(new_df, expected_rows=2)
    assert collect_sorted(table.read()) == [("old", 1)]
    assert list_superseded_versions(spark, table.location) == []
    table.replace(new_df)
    assert collect_sorted(table.read()) == [("new", 2)]
    assert [path[-1] for path in list_superseded_versions(spark, table.location)] == [
        "1",
        "2",
        "3",
    ]


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3 and str(
        checkpoint_dir
    ) in scratch.new_scratch_path(spark, "test")


def test_cluster_session_requires_shared_checkpoint_directory():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(EquisiftError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)


def test_tracker_releases_only_scratch_folders_created_in_its_context(spark):
    def create_scratch_folder():
        folder = scratch.new_scratch_path(spark, "test")
        files.write_text(spark, f"{folder}/note", "in use")
        return folder

    before = create_scratch_folder()
    with scratch.ScratchFolderTracker(spark) as tracker:
        inside = create_scratch_folder()
    after = create_scratch_folder()
    tracker.release()
    assert [files.exists(spark, path) for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]
