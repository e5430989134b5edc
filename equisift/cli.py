"""Command-line interface with one subcommand per job. A failed job exits with status 1."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from equisift.config import FACTORS, ScreenConfig
from equisift.errors import EquisiftError, SettingsError
from equisift.operators.comparables import N_PEERS, find_comparable_companies
from equisift.operators.dashboard import ALL_SECTORS
from equisift.operators.valuation import ValuationModel, sector_median_pe
from equisift.plans import (
    archive,
    dashboard,
    prices,
    research,
    screen,
    universe,
    valuation,
)
from equisift.plans.cycle import run_cycle
from equisift.plans.export import EXPORT_FORMATS, SnapshotExport
from equisift.plans.replay import replay_run
from equisift.queries.catalog import get_all_queries
from equisift.session import create_session
from equisift.sources.exports import read_lines
from equisift.sources.inputs import Inputs, Source
from equisift.sources.snapshots import read_snapshot
from equisift.sources.tables import Table, list_superseded_versions
from equisift.streaming.dashboard import LiveSessions, LiveSnapshotCards
from equisift.streaming.feeds import read_input_stream
from equisift.streaming.prices import (
    LiveDownloadHealth,
    LiveExpectedSharpe,
    LiveUpside,
    LiveWeeklyCloses,
)

log = logging.getLogger(__name__)

_LIVE_TABLES = {
    "weekly-closes": LiveWeeklyCloses,
    "expected-sharpe": LiveExpectedSharpe,
    "upside": LiveUpside,
    "download-health": LiveDownloadHealth,
    "sessions": LiveSessions,
    "snapshot-cards": LiveSnapshotCards,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("equisift").setLevel(logging.INFO)
    try:
        args.job(Inputs(spark or create_session(), args.inputs, _sources(args)), args)
    except EquisiftError as error:
        log.error("%s", error)
        return 1
    return 0


def _sources(args: Namespace) -> dict[str, Source]:
    sources = dict(args.source)
    for table, name, value in args.source_option:
        if table not in sources:
            raise SettingsError(
                f"there is no --source {table} to take the option {name}"
            )
        sources[table] = replace(
            sources[table], options={**sources[table].options, name: value}
        )
    return sources


def _build_export(args: Namespace) -> SnapshotExport | None:
    return SnapshotExport(args.output, args.export) if args.export else None


def _build_config(args: Namespace) -> ScreenConfig:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(ScreenConfig)
    }
    return ScreenConfig(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _model_location(args: Namespace) -> str:
    return args.model_location or f"{args.output}/model"


def _snapshot_location(args: Namespace) -> str:
    return args.snapshot or f"{args.output}/snapshot"


def _load_valuation_model(args: Namespace) -> ValuationModel:
    use_forest = args.model == "forest"
    return (
        valuation.make_persisted_forest_model(_model_location(args))
        if use_forest
        else sector_median_pe
    )


def _build_screen(
    inputs: Inputs, args: Namespace, limit: int | None = None
) -> screen.Screen:
    return screen.Screen(
        inputs, _build_config(args), _load_valuation_model(args), limit
    )


def _run_cycle(inputs: Inputs, args: Namespace) -> None:
    """Merge downloads, screen, publish, archive, and write the history and dashboard tables."""
    run_cycle(
        inputs,
        _build_config(args),
        args.output,
        _load_valuation_model(args),
        args.run_time,
        _build_export(args),
    )


def _run_replay(inputs: Inputs, args: Namespace) -> None:
    """Reproduce the run at --run-time and report differences caused by later price data."""
    replay_run(inputs, _build_config(args), args.output, args.run_time)


def _run_screen(inputs: Inputs, args: Namespace) -> None:
    """Run the full monthly screen and publish its snapshot."""
    if args.trial and args.export:
        raise SettingsError("a trial is not exported: it would replace the real list")
    screen_run = _build_screen(inputs, args, args.limit if args.trial else None)
    location = (
        f"{args.output}/trial_snapshot" if args.trial else f"{args.output}/snapshot"
    )
    run_time = args.run_time or datetime.now(UTC)
    screen.run_monthly_screen(
        screen_run, args.snapshot or location, run_time, _build_export(args)
    )


def _run_candidates(inputs: Inputs, args: Namespace) -> None:
    """Run only the factor screen."""
    screen.write_candidates(screen.Screen(inputs, _build_config(args)), args.output)


def _score(inputs: Inputs, args: Namespace) -> None:
    """Compute valuations for all candidates, whether or not they are undervalued."""
    screen.write_valuations(_build_screen(inputs, args), args.output)


def _run_portfolio(inputs: Inputs, args: Namespace) -> None:
    """Compute portfolio weights that maximize the expected Sharpe ratio of the month's picks."""
    research.write_portfolio(_build_screen(inputs, args), args.output)


def _run_peers(inputs: Inputs, args: Namespace) -> None:
    """Find each quoted company's most similar profitable peers."""
    peers = find_comparable_companies(valuation.load_market(inputs), args.count)
    Table(inputs.spark, f"{args.output}/peers").replace(peers)


def _run_train(inputs: Inputs, args: Namespace) -> None:
    """Train and save the forest valuation model."""
    train_fn = valuation.tune_forest if args.tune else valuation.train_and_verify_forest
    train_fn(valuation.load_market(inputs), _model_location(args))


def _run_universe(inputs: Inputs, args: Namespace) -> None:
    """Build the stock universe."""
    universe.write_universe(inputs, args.output)


def _run_ingest_listings(inputs: Inputs, args: Namespace) -> None:
    """Ingest nse_map.csv and bse_map.csv from the input folder."""
    paths = (f"{args.inputs}/{table}.csv" for table in ("nse_map", "bse_map"))
    universe.ingest_listing_files(inputs.spark, *paths, args.output)


def _run_copy_fundamentals(inputs: Inputs, args: Namespace) -> None:
    """Copy the fundamentals tables and profile their keys."""
    universe.copy_fundamentals(inputs, args.output).show()


def _run_ingest_prices(inputs: Inputs, args: Namespace) -> None:
    """Merge the downloaded batches into the price history and refresh the weekly closes."""
    history = prices.PriceHistory(inputs.spark, args.output)
    history.create_if_missing(inputs.read_or_empty("daily_prices"), args.buckets or 1)
    if args.buckets:
        history.rebucket(args.buckets)
    history.merge(prices.ingest_downloads(inputs, args.output))
    prices.refresh_weekly_closes(history.read(), _build_config(args), args.output)


def _run_ingest_frames(inputs: Inputs, args: Namespace) -> None:
    """Merge a folder of the provider's wide and flat frames into the price history."""
    flat_tickers = (
        inputs.spark.read.parquet(args.flat_tickers) if args.flat_tickers else None
    )
    closes = prices.ingest_frames(inputs.spark, args.frames, args.output, flat_tickers)
    history = prices.PriceHistory(inputs.spark, args.output)
    history.create_if_missing(inputs.read_or_empty("daily_prices"))
    history.merge(closes)


def _run_adjust_prices(inputs: Inputs, args: Namespace) -> None:
    """Adjust the daily closes for splits and dividends."""
    prices.write_adjusted_closes(inputs, _build_config(args), args.output)


def _run_build_factors(inputs: Inputs, args: Namespace) -> None:
    """Build proxy factor series from the stock universe."""
    screen.write_proxy_factors(
        screen.Screen(inputs, _build_config(args)), args.output, args.from_filings
    )


def _run_styles(inputs: Inputs, args: Namespace) -> None:
    """Cluster the tickers by their factor exposures."""
    research.write_styles(screen.Screen(inputs, _build_config(args)), args.output)


def _run_backfill(inputs: Inputs, args: Namespace) -> None:
    """Backfill the factor screen for the first of each month from --since to the run date."""
    research.backfill_factor_screen(
        inputs, _build_config(args), args.since, args.run_date, args.output, args.redo
    )


def _run_dashboard(inputs: Inputs, args: Namespace) -> None:
    """Write the dashboard tables for the current snapshot."""
    if args.from_lines:
        records = dashboard.load_current_records_from_lines(
            read_lines(inputs.spark, args.from_lines)
        )
    else:
        records = dashboard.load_current_records(
            read_snapshot(inputs.spark, _snapshot_location(args))
        )
    exclusions = dashboard.load_current_exclusions(inputs, args.output)
    dashboard.write_views(records, exclusions, f"{args.output}/dashboard", args.sector)


def _run_export(inputs: Inputs, args: Namespace) -> None:
    """Export snapshot_files: the latest run as one JSON file, and all runs as JSON Lines."""
    SnapshotExport(args.output, args.export or EXPORT_FORMATS).write(
        inputs.read("snapshot_files")
    )


def _run_exclusions(inputs: Inputs, args: Namespace) -> None:
    """Merge dashboard users' deletions into the stored exclusion list, or clear the list."""
    exclusions = dashboard.ExclusionList(inputs.spark, args.output)
    if args.restore_all:
        exclusions.restore_all()
    else:
        exclusions.create_if_missing(inputs.read_or_empty("exclusions"))
        exclusions.merge(inputs.read("dashboard_edits"))


def _run_archive(inputs: Inputs, args: Namespace) -> None:
    """Archive the published snapshots, then write their flattened records and the list history."""
    snapshot_archive = archive.SnapshotArchive(inputs.spark, args.output)
    snapshot_archive.create_if_missing(inputs.read_or_empty("snapshot_files"))
    snapshot_archive.add_published(_snapshot_location(args))
    documents = snapshot_archive.read()
    bars = inputs.read_or_empty("daily_prices")
    archive.flatten_archive(documents, args.output)
    archive.write_list_history(documents, bars, _build_config(args), args.output)


def _run_stream(inputs: Inputs, args: Namespace) -> None:
    """Update a live table by streaming the files that arrive in a folder."""
    spark = inputs.spark
    table_cls = _LIVE_TABLES[args.table]
    location = f"{args.output}/live/{args.table}"
    if table_cls is LiveExpectedSharpe:
        live_table = LiveExpectedSharpe(
            spark, location, inputs.read("factor_returns"), _build_config(args)
        )
    elif table_cls is LiveUpside:
        records = dashboard.load_current_records(
            read_snapshot(spark, _snapshot_location(args))
        )
        live_table = LiveUpside(spark, location, records)
    else:
        live_table = table_cls(spark, location)
    stream = read_input_stream(
        spark, live_table.source, args.feed, args.files_per_batch
    )
    live_table.start(stream, args.interval).awaitTermination()


def _run_query(inputs: Inputs, args: Namespace) -> None:
    """Run a predefined query and store its result."""
    result = get_all_queries()[args.name](
        inputs.spark, args.inputs, _build_config(args), _sources(args)
    )
    Table(inputs.spark, f"{args.output}/queries/{args.name}").replace(result).show()


def _run_superseded(inputs: Inputs, args: Namespace) -> None:
    """List a result's superseded version folders, which new readers no longer need."""
    for path in list_superseded_versions(inputs.spark, f"{args.output}/{args.result}"):
        print(path)


def _parse_source(text: str) -> tuple[str, Source]:
    table, _, source_spec = text.partition("=")
    file_format, _, path = source_spec.partition(":")
    if not path and file_format != "jdbc":
        raise ArgumentTypeError("expected TABLE=FORMAT:PATH or TABLE=jdbc")
    return table, Source(path or None, file_format)


def _parse_source_option(text: str) -> tuple[str, str, str]:
    key, separator, value = text.partition("=")
    table, _, name = key.partition(".")
    if not (separator and name):
        raise ArgumentTypeError("expected TABLE.OPTION=VALUE")
    return table, name, value


def _build_parser() -> ArgumentParser:
    io_opts = ArgumentParser(add_help=False)
    io_opts.add_argument(
        "--inputs", required=True, help="folder of <table>.parquet inputs"
    )
    io_opts.add_argument("--output", required=True, help="folder for the results")
    io_opts.add_argument(
        "--source",
        type=_parse_source,
        action="append",
        default=[],
        metavar="TABLE=FORMAT:PATH",
        help="read one input from elsewhere, as parquet, orc, csv, json, jdbc, wide or table",
    )
    io_opts.add_argument(
        "--source-option",
        type=_parse_source_option,
        action="append",
        default=[],
        metavar="TABLE.OPTION=VALUE",
        help="an option for reading a --source, such as companies.dbtable=companies",
    )

    criteria_opts = ArgumentParser(add_help=False)
    criteria_opts.add_argument("--lookback-days", type=int)
    criteria_opts.add_argument(
        "--factors", type=lambda names: tuple(names.split(",")), help=",".join(FACTORS)
    )
    criteria_opts.add_argument(
        "--risk-free-rate", type=float, help="annual, as a fraction"
    )
    criteria_opts.add_argument("--min-sharpe", type=float)
    criteria_opts.add_argument("--min-upside-pct", type=float)
    config_opts = ArgumentParser(add_help=False, parents=[criteria_opts])
    today = datetime.now(UTC).date()
    config_opts.add_argument(
        "--run-date", type=date.fromisoformat, default=today, help="YYYY-MM-DD"
    )
    run_opts = ArgumentParser(add_help=False, parents=[config_opts])
    run_opts.add_argument(
        "--adjust-closes", action="store_true", help="for splits and dividends"
    )
    run_opts.add_argument(
        "--approximate-factors", action="store_true", help="if none are usable"
    )
    run_time_opts = ArgumentParser(add_help=False)
    run_time_opts.add_argument(
        "--run-time", type=datetime.fromisoformat, help="in UTC; default: now"
    )

    model_location_opts = ArgumentParser(add_help=False)
    model_location_opts.add_argument("--model-location", help="default: <output>/model")
    model_opts = ArgumentParser(add_help=False, parents=[model_location_opts])
    model_opts.add_argument(
        "--model", choices=["forest", "sector-median"], default="forest"
    )
    snapshot_opts = ArgumentParser(add_help=False)
    snapshot_opts.add_argument("--snapshot", help="default: <output>/snapshot")
    export_opts = ArgumentParser(add_help=False)
    export_opts.add_argument(
        "--export", action="append", choices=EXPORT_FORMATS, help="a form to deliver"
    )
    publish_opts = ArgumentParser(add_help=False, parents=[export_opts])
    publish_opts.add_argument(
        "--min-priced-pct", type=float, help="share of the universe needed"
    )
    publish_opts.add_argument(
        "--min-quoted-pct", type=float, help="share of the universe needed"
    )
    publish_opts.add_argument(
        "--max-coverage-loss-pct", type=float, help="against the published snapshot"
    )

    parser = ArgumentParser(
        prog="equisift", description="Equity screening jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[io_opts, *parents], help=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("cycle", _run_cycle, run_opts, model_opts, run_time_opts, publish_opts)
    screen_cmd = add_command(
        "screen",
        _run_screen,
        run_opts,
        model_opts,
        snapshot_opts,
        run_time_opts,
        publish_opts,
    )
    screen_cmd.add_argument(
        "--trial", action="store_true", help="publish to <output>/trial_snapshot"
    )
    screen_cmd.add_argument(
        "--limit", type=int, default=screen.TRIAL_LIMIT, help="stocks in a trial"
    )
    add_command("replay", _run_replay, criteria_opts, run_time_opts).set_defaults(
        run_date=today
    )
    add_command("candidates", _run_candidates, run_opts)
    add_command("score", _score, run_opts, model_opts)
    add_command("portfolio", _run_portfolio, run_opts, model_opts)
    add_command("peers", _run_peers).add_argument("--count", type=int, default=N_PEERS)
    train_cmd = add_command("train", _run_train, model_location_opts)
    train_cmd.add_argument(
        "--tune", action="store_true", help="cross-validate the regularisation"
    )
    add_command("universe", _run_universe)
    add_command("ingest-listings", _run_ingest_listings)
    add_command("copy-fundamentals", _run_copy_fundamentals)
    prices_cmd = add_command("ingest-prices", _run_ingest_prices, config_opts)
    prices_cmd.add_argument(
        "--buckets", type=int, help="lay the history out anew in so many buckets"
    )
    frames_cmd = add_command("ingest-frames", _run_ingest_frames)
    frames_cmd.add_argument(
        "--frames", required=True, help="folder with subfolders response_id=N"
    )
    frames_cmd.add_argument(
        "--flat-tickers", help="Parquet table of response_id and ticker"
    )
    add_command("adjust-prices", _run_adjust_prices, config_opts)
    factors_cmd = add_command("build-factors", _run_build_factors, run_opts)
    factors_cmd.add_argument(
        "--from-filings", action="store_true", help="as known in each year"
    )
    add_command("styles", _run_styles, run_opts)
    backfill_cmd = add_command("backfill", _run_backfill, config_opts)
    backfill_cmd.add_argument("--since", type=date.fromisoformat, required=True)
    backfill_cmd.add_argument(
        "--redo", action="store_true", help="replace finished run dates"
    )
    dashboard_cmd = add_command("dashboard", _run_dashboard, snapshot_opts)
    dashboard_cmd.add_argument("--sector", default=ALL_SECTORS)
    dashboard_cmd.add_argument(
        "--from-lines", help="read the snapshot from exported JSON Lines"
    )
    add_command("export", _run_export, export_opts)
    add_command("exclusions", _run_exclusions).add_argument(
        "--restore-all", action="store_true"
    )
    add_command("archive", _run_archive, config_opts, snapshot_opts)
    stream_cmd = add_command("stream", _run_stream, config_opts, snapshot_opts)
    stream_cmd.add_argument("table", choices=_LIVE_TABLES)
    stream_cmd.add_argument(
        "--feed", required=True, help="folder in which Parquet files arrive"
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    stream_cmd.add_argument(
        "--interval", help="such as '1 minute'; default: catch up and stop"
    )
    add_command("query", _run_query, config_opts).add_argument(
        "name", choices=get_all_queries(), metavar="NAME"
    )
    add_command("superseded", _run_superseded).add_argument(
        "result", help="such as price_history"
    )
    return parser
