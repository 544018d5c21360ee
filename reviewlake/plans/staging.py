"""Stage downloaded JSON Lines files in the raw zone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from reviewlake.functions.numbers import parse_whole_number
from reviewlake.scratch import new_folder
from reviewlake.session import run_concurrently, create_local_dataframe
from reviewlake.sources import downloads, json_lines
from reviewlake.sources.extracts import read_extract
from reviewlake.sources.raw_zone import RawZone
from reviewlake.sources.schemas import DATASETS, FORMATS

_REPORT_SCHEMA = (
    "dataset string, format string, n_files bigint, n_lines bigint, n_staged bigint, "
    "n_rejected bigint"
)


def stage(
    download: downloads.Download,
    raw: RawZone,
    sample_lines: int | None = None,
    extra_fields: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Overwrite the raw zone's datasets with a download and report input and output counts.

    Businesses, check-ins and tips are converted to CSV with their declared fields and any
    ``extra_fields``; lines that are not JSON objects are rejected. Reviews and users are copied
    unparsed, optionally limited to the first ``sample_lines`` lines for a trial run.
    """

    def stage_dataset(dataset: str) -> tuple:
        lines = download[dataset]
        n_files, n_lines = lines.agg(count_distinct("file_name"), count("*")).first()
        if FORMATS[dataset] == "csv":
            extra_columns = (extra_fields or {}).get(dataset, ())
            n_staged = convert_to_csv(lines, raw, dataset, extra_columns).count()
            return dataset, "csv", n_files, n_lines, n_staged, n_lines - n_staged
        if sample_lines is not None and n_lines > sample_lines:
            lines = downloads.first_lines(lines, sample_lines)
        raw.land_lines(dataset, lines)
        n_staged = raw.spark.read.text(raw.folder(dataset), lineSep="\n").count()
        return dataset, "json", n_files, n_lines, n_staged, 0

    return create_local_dataframe(
        raw.spark, run_concurrently(raw.spark, stage_dataset, DATASETS), _REPORT_SCHEMA
    )


def convert_to_csv(
    lines: DataFrame, raw: RawZone, dataset: str, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Write a dataset's JSON lines to the raw zone as CSV and return the written data."""
    raw.land(
        dataset,
        json_lines.parse_text_records(lines, [*DATASETS[dataset].names, *extra_fields]),
    )
    return raw.read(dataset)


def stage_downloads(
    spark: SparkSession, data_dir: str, sample_lines: int = 1_000_000
) -> DataFrame:
    """Stage the stored download, capping reviews and users at ``sample_lines``; report counts."""
    download = downloads.route_lines(read_extract(spark, data_dir, "download_lines"))
    return stage(download, RawZone(spark, new_folder(spark, "raw")), sample_lines)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that staging rejects, with source locations so they can be re-requested."""
    lines = downloads.with_datasets(read_extract(spark, data_dir, "download_lines"))
    csv_datasets = [
        name for name, file_format in FORMATS.items() if file_format == "csv"
    ]
    parsed = json_lines.parse_as_text(
        lines.filter(col("dataset").isin(csv_datasets)), []
    )
    return parsed.filter(col("record").isNull()).drop("record")


def json_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the downloaded businesses to CSV and return the rows with numeric columns cast."""
    lines = downloads.route_lines(read_extract(spark, data_dir, "download_lines"))[
        "business"
    ]
    written = convert_to_csv(
        lines, RawZone(spark, new_folder(spark, "raw")), "business"
    )
    doubles = {
        name: col(name).try_cast("double")
        for name in ("latitude", "longitude", "stars")
    }
    integers = {name: parse_whole_number(name) for name in ("review_count", "is_open")}
    return written.withColumns(doubles | integers)
