"""The command line. Each command runs one job and exits with 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yearbook.functions.dates import as_day
from yearbook.plans import backfill, daily, derived, export, extract, load, transform
from yearbook.queries.catalog import get_named_queries
from yearbook.schemas import API_PAGES, COUNTRY_PROFILES, RAW_OBSERVATIONS, RETIRED_KEYS
from yearbook.session import build_session
from yearbook.sources import jdbc
from yearbook.sources.archive import Archive
from yearbook.sources.feed import HttpPages, LiveFeed, ReplayFeed, PageSource
from yearbook.sources.folder import Folder
from yearbook.sources.lake import Lake
from yearbook.sources.layers import JSON_COMPRESSION
from yearbook.sources.staging import JdbcStaging
from yearbook.sources.tables import BATCH_BYTES, get_star_paths, stream_table
from yearbook.streaming.control import await_all
from yearbook.streaming.responses import CompleteAttempts, FetchHealth
from yearbook.streaming.snapshots import (
    CleanedSnapshots,
    CountryAverages,
    LatestValues,
    StarLoader,
)

log = logging.getLogger("yearbook")

DERIVED_TABLES = {
    "analytics": derived.rebuild_analytics,
    "by-year": derived.rebuild_year_layer,
    "rejected": derived.quarantine_rejected,
    "value-history": derived.rebuild_value_history,
}

STREAMS = {
    "cleaned": (CleanedSnapshots, RAW_OBSERVATIONS),
    "country-averages": (CountryAverages, RAW_OBSERVATIONS),
    "latest-values": (LatestValues, RAW_OBSERVATIONS),
    "complete-attempts": (CompleteAttempts, API_PAGES),
    "fetch-health": (FetchHealth, API_PAGES),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(settings=dict(args.conf))
        staging = (
            JdbcStaging(spark, _jdbc_options(spark)) if args.jdbc_staging else None
        )
        outcome = args.run(Lake(spark, args.root, staging, args.raw_compression), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    succeeded = outcome is not False
    log.info("%s %s", args.command, "succeeded" if succeeded else "failed")
    return 0 if succeeded else 1


def _init(lake: Lake, args: argparse.Namespace) -> None:
    """Create staging and the star where they are missing."""
    if args.adopt:
        lake.warehouse.adopt(get_star_paths(lake.spark, args.adopt))
    lake.create_warehouse()


def _daily(lake: Lake, args: argparse.Namespace) -> bool:
    """Extract, land and transform one day."""
    return daily.run_day(
        lake,
        _create_page_source(lake, args),
        args.run_date,
        args.load_time,
        retry_seconds=args.retry_seconds,
        incremental=args.incremental,
    ).succeeded


def _extract(lake: Lake, args: argparse.Namespace) -> bool:
    """Fetch a day's pages and save their records."""
    return extract.extract(
        lake, _create_page_source(lake, args), args.run_date
    ).succeeded


def _land(lake: Lake, args: argparse.Namespace) -> None:
    """Make a day's saved records its raw snapshot."""
    extract.land(lake, args.run_date)


def _import(lake: Lake, args: argparse.Namespace) -> None:
    """Add to the raw layer the extracts that only an archive of data.json files holds."""
    extract.land_archive(lake, Archive(Folder(lake.spark, args.archive)))


def _transform(lake: Lake, args: argparse.Namespace) -> bool:
    """Clean, summarise and load all raw snapshots."""
    return transform.transform(
        lake, args.run_date, args.load_time, _read_raw_records(lake, args)
    ).succeeded


def _load(lake: Lake, args: argparse.Namespace) -> None:
    """Load the batch that is waiting in staging."""
    load.load_staged(lake.warehouse, lake.staging, args.load_time or _now())


def _backfill(lake: Lake, args: argparse.Namespace) -> None:
    """Replay snapshots into the star in date order, resuming where the last backfill ended."""
    log.info("%s", backfill.backfill(lake, _read_raw_records(lake, args), args.name))


def _retire(lake: Lake, args: argparse.Namespace) -> None:
    """Delete countries, years or indicators together with their facts."""
    load.retire_dimension_rows(
        lake.warehouse,
        Folder(lake.spark, args.requests).read_parquet(RETIRED_KEYS.schema),
    )


def _classify(lake: Lake, args: argparse.Namespace) -> None:
    """Set the countries' regions and income levels."""
    profiles = Folder(lake.spark, args.profiles).read_parquet(COUNTRY_PROFILES.schema)
    load.classify_countries(lake.warehouse, profiles)


def _unite(lake: Lake, _: argparse.Namespace) -> None:
    """Merge the countries that are stored under several codes."""
    load.merge_countries(lake.warehouse, lake.raw.read())


def _rollback(lake: Lake, args: argparse.Namespace) -> None:
    """Make an earlier version of the star the current one again."""
    log.info("published version %d", lake.warehouse.restore(args.version).number)


def _rebuild(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild a derived table from the raw layer."""
    DERIVED_TABLES[args.table](lake, lake.raw.read())


def _stream(lake: Lake, args: argparse.Namespace) -> None:
    """Keep a table current as files arrive."""
    home = lake.streams / (args.name or args.table)
    arriving = partial(
        stream_table, lake.spark, args.root, batch_bytes=args.batch_bytes
    )
    if args.table == "star":
        loader = StarLoader(home, lake.warehouse, _now, args.fact_buckets)
        await_all(*loader.start(arriving(RAW_OBSERVATIONS), args.every))
    else:
        job, source = STREAMS[args.table]
        await_all(job(home).start(arriving(source), args.every))


def _export(lake: Lake, _: argparse.Namespace) -> None:
    """Copy the star into the SQL database."""
    export.export_star(lake.warehouse, _jdbc_options(lake.spark))


def _unused(lake: Lake, args: argparse.Namespace) -> None:
    """List the folders that recent versions of their table no longer use."""
    for folder in lake.unused_folders(args.keep_versions):
        print(folder)


def _query(lake: Lake, args: argparse.Namespace) -> None:
    """Run a named query on a lake or a folder of tables, which stays unchanged."""
    result = get_named_queries()[args.name](lake.spark, lake.root.uri)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _create_page_source(lake: Lake, args: argparse.Namespace) -> PageSource:
    if args.responses:
        return ReplayFeed(
            Folder(lake.spark, args.responses).read_parquet(API_PAGES.schema)
        )
    if not args.indicator:
        raise ValueError("--feed-url needs at least one --indicator")
    return LiveFeed(
        HttpPages(args.feed_url, args.per_page),
        args.indicator,
        lake.responses,
        connections=args.connections,
        pause_seconds=args.pause_seconds,
    )


def _read_raw_records(lake: Lake, args: argparse.Namespace) -> DataFrame:
    if args.archive:
        return (
            Archive(Folder(lake.spark, args.archive))
            .scan(lake.archive_problems)
            .records
        )
    return lake.mirror.read() if args.incremental else lake.raw.read()


def _jdbc_options(spark: SparkSession) -> dict[str, str]:
    options = jdbc.options_from_settings(spark)
    if "url" not in options:
        raise ValueError(f"name the database in the setting {jdbc.SETTINGS_PREFIX}url")
    return options


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "yearbook",
        epilog="@FILE reads arguments from a file.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable[[Lake, argparse.Namespace], bool | None],
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        own = commands.add_parser(name, help=purpose, description=purpose)
        own.set_defaults(run=run)
        own.add_argument("--root", required=True, help="URI of the lake")
        own.add_argument(
            "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
        )
        own.add_argument(
            "--jdbc-staging", action="store_true", help="stage in the SQL database"
        )
        own.add_argument(
            "--raw-compression",
            default=JSON_COMPRESSION,
            help="codec for new snapshots, or none",
        )
        return own

    day, fetch, land, clean, staged, replay = map(
        command, (_daily, _extract, _land, _transform, _load, _backfill)
    )
    for own in (day, fetch, land, clean):
        own.add_argument(
            "--run-date", type=as_day, default=_now().date(), help="default: today"
        )
    for own in (day, clean, staged):
        stamp = "stamp of loaded facts; default: 06:00 on the run date, or now if there is none"
        own.add_argument("--load-time", type=datetime.fromisoformat, help=stamp)
    for own in (day, fetch):
        source = own.add_mutually_exclusive_group(required=True)
        source.add_argument("--feed-url", help="base URL of the live feed")
        source.add_argument(
            "--responses", help="Parquet log of responses to replay instead"
        )
        own.add_argument(
            "--indicator", action="extend", nargs="+", help="indicators to fetch"
        )
        own.add_argument("--per-page", type=int, default=HttpPages.per_page)
        own.add_argument("--connections", type=int, default=LiveFeed.connections)
        own.add_argument(
            "--pause-seconds", type=float, default=30, help="before fetching again"
        )
    for own in (day, clean, replay):
        own.add_argument(
            "--incremental", action="store_true", help="parse only newly landed days"
        )
    for own in (clean, replay):
        own.add_argument(
            "--archive", help="read the data.json files below this URI instead"
        )
    day.add_argument("--retry-seconds", type=float, default=daily.RETRY_DELAY_SECONDS)
    replay.add_argument(
        "--name", default="backfill", help="name under which progress is kept"
    )

    command(_init).add_argument(
        "--adopt", help="folder of existing star tables to start from"
    )
    command(_import).add_argument("archive", help="URI above the dated folders")
    command(_retire).add_argument(
        "requests", help="Parquet table of dimension and dim_key"
    )
    command(_classify).add_argument(
        "profiles", help="Parquet table of country profiles"
    )
    command(_rollback).add_argument(
        "version", type=int, help="number of the version to restore"
    )
    command(_rebuild).add_argument("table", choices=DERIVED_TABLES)
    command(_unite)
    command(_export)
    command(_unused).add_argument("--keep-versions", type=int, default=2)

    stream = command(_stream)
    stream.add_argument("table", choices=["star", *STREAMS])
    stream.add_argument(
        "--name", help="the stream's folder; a new one rebuilds the table"
    )
    stream.add_argument(
        "--every", help="such as '10 minutes'; default: catch up, then exit"
    )
    stream.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="0: no limit"
    )
    stream.add_argument(
        "--fact-buckets", type=int, help="default: by the size of the facts"
    )

    query = command(_query)
    purposes = {
        name: run.__doc__.splitlines()[0]
        for name, run in sorted(get_named_queries().items())
    }
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {purpose}" for name, purpose in purposes.items()
    )
    query.add_argument(
        "name", choices=purposes, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "--output", help="write Parquet to this new folder instead of showing rows"
    )
    return parser
