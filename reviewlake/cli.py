"""Load, validate and query a data lake of local-business reviews."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from reviewlake import scratch
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import review_table
from reviewlake.plans import builds, erasure, ingest, partitions, staging
from reviewlake.plans.history import BusinessHistory
from reviewlake.plans.upserts import ReviewStore
from reviewlake.quality import landing
from reviewlake.quality.stored_tables import TableCheckError, require_populated
from reviewlake.reports import discover_reports, get_report_options
from reviewlake.session import create_session, create_local_dataframe
from reviewlake.sources import downloads, formats, keyed_table, schemas
from reviewlake.sources.extracts import extract_path
from reviewlake.sources.raw_zone import RawZone
from reviewlake.streaming import activity, reviews
from reviewlake.streaming.runtime import LandingFolder, RunMode

Handler = Callable[[SparkSession, Namespace], DataFrame | None]

# Streaming table kind -> (class, input feeds, optional reader for a static lake table).
_LIVE_TABLES = {
    "reviews": (reviews.ReviewsStream, ["review"], Catalog.businesses),
    "versions": (reviews.ReviewVersionsStream, ["update"], None),
    "ratings": (reviews.BusinessRatingsStream, ["update"], Catalog.reviews),
    "weekly-visits": (activity.WeeklyVisitsStream, ["checkin"], Catalog.businesses),
    "sessions": (activity.UserSessionsStream, ["review", "tip"], None),
    "tip-pairs": (activity.TipPairsStream, ["review", "tip"], None),
}
_FEED_SCHEMAS = {**schemas.DATASETS, "update": schemas.REVIEW_UPDATE}
_FEED_FORMATS = {**schemas.FORMATS, "update": "json"}

log = logging.getLogger("reviewlake")


class UsageError(ValueError):
    """Raised when arguments parse successfully but are invalid or incompatible."""


def _stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage a directory of downloaded JSON Lines files into the raw zone."""
    extra_fields = {dataset: names.split(",") for dataset, names in args.keep}
    with downloads.open_download(spark, args.download) as download:
        return staging.stage(
            download, RawZone(spark, args.raw), args.sample_lines, extra_fields
        )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage a full download and build the lake from it, quarantining invalid records."""
    lines = downloads.store_download(
        spark, args.download, scratch.new_folder(spark, "download")
    )
    return ingest.ingest(lines, args.raw, args.lake)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Write source data as Parquet extracts for reports that read raw data."""
    if not any(
        [
            args.download,
            args.raw,
            args.next_raw,
            args.updates,
            args.dated,
            args.erasures,
        ]
    ):
        raise UsageError("Name at least one delivery to extract")
    if args.download:
        downloads.store_download(
            spark, args.download, extract_path(args.data, "download_lines")
        )
    extracts = {}
    if args.raw:
        extracts |= {
            f"raw_{name}": RawZone(spark, args.raw).read(name)
            for name in schemas.FORMATS
        }
    if args.next_raw:
        extracts["raw_business_next"] = RawZone(spark, args.next_raw).read("business")
    if args.updates:
        extracts["review_updates"] = _read_updates(spark, args.updates)
    if args.dated:
        snapshots = (
            RawZone(spark, raw)
            .read("business")
            .withColumn("delivery_date", to_date(lit(day)))
            for day, raw in args.dated
        )
        extracts["business_deliveries"] = reduce(DataFrame.unionByName, snapshots)
    if args.erasures:
        extracts["erasure_requests"] = formats.read_csv(spark, args.erasures).select(
            "user_id"
        )
    for name, df in extracts.items():
        formats.replace_table(df, extract_path(args.data, name))


def _read_updates(spark: SparkSession, path: str) -> DataFrame:
    return formats.read_json_lines(spark, path, schemas.REVIEW_UPDATE, fail_fast=True)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Report which raw datasets have landed and fail if any are missing."""
    raw_zone = RawZone(spark, args.raw)
    _write_or_show(landing.audit(raw_zone), args)
    landing.require_landed(raw_zone, list(schemas.DATASETS))


def _build_options(args: Namespace) -> builds.BuildOptions:
    return builds.BuildOptions(args.resume, args.infer_schemas, args.split_csv)


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite and validate all six lake tables."""
    return builds.load_all(spark, args.raw, args.lake, _build_options(args))


def _load_activity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite and validate the tip, checkin and user tables."""
    return builds.load_activity(spark, args.raw, args.lake, _build_options(args))


def _load_businesses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite and validate the business, restaurant and review tables."""
    return builds.load_businesses(spark, args.raw, args.lake, _build_options(args))


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fail unless all six lake tables have columns and rows."""
    return require_populated(spark, args.lake, builds.LAKE_TABLES)


def _reviews_and_businesses(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Read reviews and businesses from the raw zone, skipping reviews a build would quarantine."""
    raw_zone = RawZone(spark, args.raw)
    valid_df, rejected_df = raw_zone.read_screened("review")
    if rejected_count := rejected_df.count():
        log.warning("Leaving out %d review lines that cannot be loaded", rejected_count)
    return valid_df, builds.define_table("business", raw_zone.read)


def _partition(spark: SparkSession, args: Namespace) -> None:
    """Write the review table partitioned by year or month."""
    reviews_df = review_table(*_reviews_and_businesses(spark, args))
    partitions.write_by_period(reviews_df, args.table, args.by)


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the given year or month review partitions, or those affected by updates."""
    if bool(args.periods) == bool(args.updates):
        raise UsageError("Give either periods or --updates")
    source_dfs = _reviews_and_businesses(spark, args)
    if args.updates:
        updates = _read_updates(spark, args.updates)
        reloaded = partitions.reload_updated_periods(
            *source_dfs, updates, args.table, args.by
        )
        log.info("Reloaded %s", ", ".join(reloaded))
    else:
        partitions.reload_periods(
            review_table(*source_dfs), args.table, args.by, args.periods
        )


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the raw zone's business snapshot to the history table as of the given date."""
    history = BusinessHistory(spark, args.table)
    history.extend(RawZone(spark, args.raw).read("business"), args.date)
    return history.read()


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Delete users from the lake by user_id, given a CSV file of erasure requests."""
    erasure.erase(spark, args.lake, formats.read_csv(spark, args.requests))


def _superseded(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the superseded directories of a review store, history table or streaming table."""
    folders = keyed_table.superseded_folders(spark, args.table)
    return create_local_dataframe(
        spark, [(folder,) for folder in folders], "folder string"
    )


def _upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert JSON Lines batches of new and edited reviews into a review store."""
    store = ReviewStore(spark, args.store)
    if args.start_from:
        store.start(RawZone(spark, args.start_from).read("review"))
    for path in args.deliveries:
        store.merge(_read_updates(spark, path))
    return store.read()


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update a streaming table from its input directories, once or at a trigger interval."""
    stream_cls, feeds, read_static = _LIVE_TABLES[args.kind]
    if len(args.inbox) != len(feeds):
        raise UsageError(
            f"{args.kind} needs one --inbox for each of: {', '.join(feeds)}"
        )
    if read_static and not args.lake:
        raise UsageError(f"{args.kind} needs --lake")
    static_dfs = [read_static(Catalog(spark, args.lake))] if read_static else []
    table = stream_cls(spark, args.table, *static_dfs)
    streams = [
        LandingFolder(spark, path, _FEED_SCHEMAS[feed], _FEED_FORMATS[feed]).stream()
        for path, feed in zip(args.inbox, feeds)
    ]
    table.start(*streams, RunMode(args.every, args.state_partitions)).awaitTermination()
    return table.read()


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on a lake or a directory of extracts. See the list command for report names."""
    report = discover_reports().get(args.name)
    if report is None:
        raise UsageError(f"There is no report named {args.name}")
    defaults = get_report_options(report)
    try:
        options = {name: type(defaults[name])(value) for name, value in args.set}
    except (KeyError, ValueError) as error:
        raise UsageError(
            f"The options of {args.name}, with defaults, are {defaults}"
        ) from error
    return report(spark, args.data, **options)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the six lake tables."""
    return Catalog(spark, args.data).sql(args.statement)


def _print_reports() -> None:
    for name, report in discover_reports().items():
        options = "".join(
            f" [{option}={value}]"
            for option, value in get_report_options(report).items()
        )
        print(f"{name}{options}\n    {inspect.getdoc(report).splitlines()[0]}")


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output, mode="overwrite" if args.overwrite else "error")
    else:
        df.show(args.rows, truncate=60)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _build_parser() -> ArgumentParser:
    kv_opts = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common = ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument("--conf", help="a Spark setting", **kv_opts)
    common.add_argument("--output", help="write the result to this new Parquet table")
    common.add_argument(
        "--overwrite", action="store_true", help="let --output replace a table"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    parser = ArgumentParser(prog="reviewlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name all reports and their options.")

    def add_command(name: str, handler: Handler, *positionals: str) -> ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.set_defaults(handler=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    stage = add_command("stage", _stage, "download", "raw")
    stage.add_argument(
        "--keep", help="further fields for CSV, such as tip=mobile,likes", **kv_opts
    )
    stage.add_argument(
        "--sample-lines", type=int, help="keep only so many reviews and users"
    )
    add_command("ingest", _ingest, "download", "raw", "lake")

    extract = add_command("extract", _extract, "data")
    extract.add_argument("--download", help="a folder of downloaded files")
    extract.add_argument("--raw", help="a raw zone")
    extract.add_argument("--next-raw", help="the raw zone with next month's businesses")
    extract.add_argument("--updates", help="JSON lines of new and edited reviews")
    extract.add_argument(
        "--dated", help="a business delivery, such as 2020-01-01=raw/", **kv_opts
    )
    extract.add_argument(
        "--erasures", help="a CSV file with the user_id of each request"
    )

    add_command("audit", _audit, "raw")
    loads = {
        "build": _build,
        "load-activity": _load_activity,
        "load-businesses": _load_businesses,
    }
    for name, handler in loads.items():
        load = add_command(name, handler, "raw", "lake")
        load.add_argument(
            "--resume", action="store_true", help="keep tables that are up to date"
        )
        load.add_argument(
            "--infer-schemas", action="store_true", help="keep all JSON fields"
        )
        load.add_argument(
            "--split-csv",
            action="append",
            default=[],
            choices=[
                dataset for dataset, fmt in schemas.FORMATS.items() if fmt == "csv"
            ],
            help="a dataset in which no value spans lines",
        )
    add_command("check", _check, "lake")
    add_command("erase", _erase, "lake", "requests")
    add_command("history", _history, "raw", "table").add_argument(
        "date", type=date.fromisoformat
    )
    add_command("superseded", _superseded, "table")

    granularities = [partitions.BY_YEAR, partitions.BY_MONTH]
    partition = add_command("partition", _partition, "raw", "table")
    partition.add_argument("--by", choices=granularities, default=partitions.BY_YEAR)
    reload = add_command("reload", _reload, "raw", "table")
    reload.add_argument("periods", nargs="*", help="such as 2019, 2019-05 or unknown")
    reload.add_argument("--by", choices=granularities, default=partitions.BY_YEAR)
    reload.add_argument(
        "--updates", help="JSON lines of all updates since the raw delivery"
    )

    upsert = add_command("upsert", _upsert, "store")
    upsert.add_argument("deliveries", nargs="*")
    upsert.add_argument(
        "--start-from", metavar="RAW", help="fill a new store from this raw zone"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("kind", choices=_LIVE_TABLES)
    stream.add_argument("table")
    stream.add_argument(
        "--inbox", action="append", required=True, help="a folder to follow"
    )
    stream.add_argument(
        "--lake", help="where the businesses or the first reviews come from"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="fixed at a table's first start"
    )

    add_command("report", _report, "name", "data").add_argument(
        "--set", help="an option", **kv_opts
    )
    add_command("sql", _sql, "data", "statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if an input or output table fails validation."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_reports()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = create_session(args.master, dict(args.conf))
    with scratch.released_afterwards(spark):
        try:
            result = args.handler(spark, args)
            if result is not None:
                _write_or_show(result, args)
        except UsageError as error:
            parser.error(str(error))
        except (
            FileNotFoundError,
            FileExistsError,
            TableCheckError,
            AnalysisException,
        ) as error:
            if isinstance(error, TableCheckError):
                error.report.show()
            log.error("%s", error)
            return 1
    return 0
