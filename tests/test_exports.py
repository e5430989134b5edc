"""Test exporting snapshots as a single JSON file and as JSON Lines."""

import json
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from equisift import InputError, PublishError, SettingsError
from equisift.cli import main
from equisift.plans.dashboard import (
    load_current_records_from_lines,
    load_current_records,
)
from equisift.plans.export import SnapshotExport
from equisift.sources import snapshots
from equisift.sources.exports import read_lines, read_single_file, write_single_file
from equisift.sources.schemas import STOCK_RECORD_SCHEMA
from equisift.sources.snapshots import read_snapshot
from equisift.sources.tables import read_table
from equisift.toolkit import files
from tests.support import (
    NAN,
    make_df,
    collect_sorted,
    session_settings,
    stopped_before_commit,
)

NOVEMBER = date(2025, 11, 1)
DECEMBER = date(2025, 12, 1)
NAME = 'A "quoted"\nname \\   कंपनी 🙂'


def make_stock(symbol, **fields):
    return dict.fromkeys(STOCK_RECORD_SCHEMA.names) | {"symbol": symbol, **fields}


def documents(spark, *rows):
    serialized_rows = [
        (*key, json.dumps(body) if isinstance(body, dict) else body)
        for *key, body in rows
    ]
    return make_df(spark, "snapshot_files", serialized_rows)


def parse_strict_json(text):
    return json.loads(text, parse_constant=pytest.fail)


def test_both_formats_are_valid_json_with_all_fields(spark, tmp_path, caplog):
    first_doc = {
        "last_updated": "2025-12-01 03:00:00",
        "stocks": [make_stock("Z", name=NAME), make_stock("B")],
    }
    second_doc = {
        "stocks": [{"symbol": "A", "fair_price": NAN, "actual_pe": 0.1 + 0.2}]
    }
    # The last document body is intentionally truncated.
    rows = (
        (9, NOVEMBER, {}),
        (3, DECEMBER, second_doc),
        (2, DECEMBER, first_doc),
        (4, DECEMBER, '{"sto'),
    )
    export = SnapshotExport(str(tmp_path))
    assert export.write(documents(spark, *rows)) == DECEMBER
    assert "1 documents are unreadable" in caplog.text
    assert collect_sorted(
        read_table(spark, f"{tmp_path}/export_quarantine"), "file_id"
    ) == [(4,)]

    (path,) = (tmp_path / "data").iterdir()
    stocks = [*first_doc["stocks"], make_stock("A", actual_pe=0.1 + 0.2)]
    assert parse_strict_json(path.read_text()) == {**first_doc, "stocks": stocks}
    assert collect_sorted(
        load_current_records(read_snapshot(spark, str(path))), "pos", "name"
    )[0] == (1, NAME)

    part_contents = [part.read_text() for part in Path(export.lines).glob("*/part-*")]
    records = [
        parse_strict_json(line) for text in part_contents for line in text.splitlines()
    ]
    expected_keys = [(2, 1), (2, 2), (3, 1), (9, 0)]
    actual = {
        (record["file_id"], record["pos"]): {
            field: record[field] for field in stocks[0]
        }
        for record in records
    }
    assert actual == dict(zip(expected_keys, [*stocks, make_stock(None)]))


def test_large_snapshot_is_read_in_chunks_and_preserves_order(spark, tmp_path):
    stocks = [
        make_stock(f"S{n * 7919 % 3000}", name=NAME if n % 2 else None)
        for n in range(3000)
    ]
    export = SnapshotExport(str(tmp_path))
    export.write(documents(spark, (1, DECEMBER, {"stocks": stocks})))
    expected = [
        (pos, stock["symbol"], stock["name"])
        for pos, stock in enumerate(stocks, start=1)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        lines_df = read_lines(spark, export.lines)
        assert lines_df.select(spark_partition_id()).distinct().count() > 10
        assert collect_sorted(lines_df, "pos", "symbol", "name") == expected
        assert (
            collect_sorted(
                read_single_file(spark, export.file), "pos", "symbol", "name"
            )
            == expected
        )
        with mock.patch.object(snapshots, "RECORDS_PER_DOCUMENT", 700):
            chunks_df = read_snapshot(spark, export.file)
        bodies = [
            parse_strict_json(body)
            for _, body in collect_sorted(chunks_df, "file_id", "body")
        ]
        assert [len(body["stocks"]) for body in bodies] == [700, 700, 700, 700, 200]
        records_df = snapshots.assign_global_positions(load_current_records(chunks_df))
        assert collect_sorted(records_df, "pos", "symbol", "name") == expected


# Each case corrupts a five-line export by writing only the lines at the given indices.
@pytest.mark.parametrize(
    "kept", [[0, 1, 2], [1, 2, 4], [0, 2, 3, 4], [0, 1, 1, 4], [0, 1, 4, 4]]
)
def test_corrupt_file_is_rejected_instead_of_partially_read(spark, tmp_path, kept):
    lines = [
        '{"last_updated": "x", "stocks": [',
        ' {"symbol":"A"}',
        *[',{"symbol":"B"}'] * 2,
        "]}",
    ]
    valid_path = tmp_path / "whole.json"
    corrupt_path = tmp_path / "damaged.json"
    valid_path.write_text("\n".join(lines))
    corrupt_path.write_text("\n".join(lines[index] for index in kept))
    assert read_single_file(spark, str(valid_path)).count() == 3
    with pytest.raises(InputError, match="incomplete"):
        read_single_file(spark, str(corrupt_path))
    parsed_df = snapshots.parse_documents(read_snapshot(spark, str(corrupt_path)))
    assert collect_sorted(snapshots.get_unreadable_documents(parsed_df), "reason") == [
        ("malformed",)
    ]


@pytest.mark.parametrize("indent", [None, 4])
def test_externally_written_file_is_read_as_single_document(spark, tmp_path, indent):
    body = json.dumps(
        {"last_updated": "x", "stocks": [make_stock("A"), make_stock("B")]},
        indent=indent,
    )
    (tmp_path / "other.json").write_text(body)
    assert collect_sorted(
        read_snapshot(spark, f"{tmp_path}/other.json"), "file_id", "body"
    ) == [(1, body)]


def test_export_replaces_previous_export_atomically(spark, tmp_path):
    export = SnapshotExport(str(tmp_path))
    old_row = (1, NOVEMBER, {"last_updated": "x", "stocks": [make_stock("A")]})
    export.write(documents(spark, old_row))
    original_text = Path(export.file).read_text()
    lines_df = read_lines(spark, export.lines)
    with pytest.raises(PublishError, match="was not replaced"):
        write_single_file(
            lines_df.withColumn("name", raise_error("on purpose")), export.file
        )
    updated_df = documents(spark, old_row, (2, DECEMBER, {"stocks": []}))
    with stopped_before_commit("snapshot_lines"), pytest.raises(PublishError):
        export.write(updated_df)
    assert [path.read_text() for path in (tmp_path / "data").iterdir()] == [
        original_text
    ]
    assert collect_sorted(read_lines(spark, export.lines)) == collect_sorted(lines_df)

    export.write(updated_df)
    assert parse_strict_json(Path(export.file).read_text()) == {
        "last_updated": "N/A",
        "stocks": [],
    }
    assert collect_sorted(read_single_file(spark, export.file), "pos", "symbol") == [
        (0, None)
    ]
    assert load_current_records_from_lines(read_lines(spark, export.lines)).count() == 0


def test_rename_with_overwrite_replaces_existing_file(spark, tmp_path):
    for name in ("new", "old"):
        (tmp_path / name).write_text(name)
    files._rename_with_overwrite(
        spark,
        *(
            files.resolve_hadoop_path(spark, f"{tmp_path}/{n}")[1]
            for n in ("new", "old")
        ),
    )
    assert [path.read_text() for path in tmp_path.iterdir()] == [
        (tmp_path / "old").read_text()
    ]
    assert (tmp_path / "old").read_text() == "new"


def test_writes_only_requested_formats(spark, tmp_path):
    export = SnapshotExport(str(tmp_path), ["file"])
    assert export.write(documents(spark)) is None
    assert parse_strict_json(Path(export.file).read_text())["stocks"] == []
    assert (
        read_lines(spark, export.lines).count() == 0 and not Path(export.lines).exists()
    )
    with pytest.raises(SettingsError):
        SnapshotExport(str(tmp_path), ["pdf"])


def test_monthly_run_exports_both_formats_and_dashboard_reads_json_lines(
    spark, awkward_dir, tmp_path
):
    path_args = f"--inputs {awkward_dir} --output {tmp_path}"
    export = SnapshotExport(str(tmp_path))
    export_args = "--export file --export lines"
    command = (
        f"screen --run-date 2026-01-01 --model sector-median {export_args} {path_args}"
    )
    assert main(f"{command} --trial".split(), spark) == 1
    assert main(command.split(), spark) == 0
    ((body,),) = collect_sorted(read_snapshot(spark, f"{tmp_path}/snapshot"), "body")
    published = parse_strict_json(body)
    assert (
        published["stocks"]
        and parse_strict_json(Path(export.file).read_text()) == published
    )

    assert (
        main(f"dashboard --from-lines {export.lines} {path_args}".split(), spark) == 0
    )
    cards = read_table(spark, f"{tmp_path}/dashboard/cards").first()
    assert cards.last_updated == published["last_updated"] and cards.n_stocks > 0
