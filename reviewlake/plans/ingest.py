"""Ingest a full download into the lake in one run, with row count reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from reviewlake.plans import builds, staging
from reviewlake.quality.stored_tables import (
    SUCCESS,
    TableCheckError,
    run_and_get_report,
)
from reviewlake.scratch import new_folder
from reviewlake.session import run_concurrently, create_local_dataframe
from reviewlake.sources import downloads, files
from reviewlake.sources.extracts import read_extract
from reviewlake.sources.formats import replace_table
from reviewlake.sources.raw_zone import RawZone
from reviewlake.sources.schemas import DATASETS, FORMATS
from reviewlake.sources.screening import screen

_REPORT_SCHEMA = (
    "table_name string, n_lines bigint, n_quarantined bigint, n_left_out bigint, n_rows bigint, "
    "status string"
)


def ingest(download: DataFrame, raw_root: str, lake_root: str) -> DataFrame:
    """Overwrite the raw zone, all six tables and the quarantine; return a reconciliation report.

    ``download`` has the columns ``file_name``, ``byte_offset`` and ``line``. Invalid lines are
    written unchanged to ``quarantine/download``. Valid lines that produce no row in a table count
    towards its ``n_left_out``. Raises `TableCheckError`, with the report, if a table is empty.
    """
    spark = download.sparkSession
    raw = RawZone(spark, raw_root)
    lines = downloads.with_datasets(download)
    validated = {
        name: screen(lines.filter(col("dataset") == name), name, strict=True)
        for name in DATASETS
    }
    run_concurrently(
        spark,
        lambda name: _stage_dataset(validated[name].accepted, raw, name),
        DATASETS,
    )
    rejected = reduce(
        DataFrame.union, (result.quarantined for result in validated.values())
    )
    quarantine = replace_table(
        rejected, files.join(lake_root, builds.QUARANTINE, "download")
    )
    options = builds.BuildOptions(check_inputs=False)
    table_stats = run_and_get_report(
        builds.load_all, spark, raw_root, lake_root, options
    ).collect()

    n_lines, n_quarantined = (
        dict.fromkeys(DATASETS, 0) | dict(df.groupBy("dataset").count().collect())
        for df in (lines, quarantine)
    )
    report_rows = []
    for name, _, n_rows, status in table_stats:
        dataset = builds.INPUTS[name][0]
        counts = n_lines[dataset], n_quarantined[dataset]
        n_excluded = (
            _count_orphans(raw) if name == "review" else counts[0] - counts[1] - n_rows
        )
        report_rows.append((name, *counts, n_excluded, n_rows, status))
    report = create_local_dataframe(spark, report_rows, _REPORT_SCHEMA)
    failed_tables = [row.table_name for row in table_stats if row.status != SUCCESS]
    if failed_tables:
        raise TableCheckError(
            f"The download gave no rows for: {', '.join(failed_tables)}", report
        )
    return report


def _stage_dataset(valid_lines: DataFrame, raw: RawZone, dataset: str) -> None:
    if FORMATS[dataset] == "csv":
        staging.convert_to_csv(valid_lines.select("line"), raw, dataset)
    else:
        # A carriage return is whitespace in valid JSON, but readers treat it as a line separator.
        raw.land_lines(
            dataset, valid_lines.withColumn("line", regexp_replace("line", "\r", " "))
        )


def _count_orphans(raw: RawZone) -> int:
    """Count reviews with no matching business.

    Duplicate businesses fan out the review join, so this cannot be derived from row counts.
    """
    return (
        raw.read("review")
        .join(raw.read("business"), "business_id", "left_anti")
        .count()
    )


def download_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored download into a new lake and report line and row counts per table."""
    download = read_extract(spark, data_dir, "download_lines")
    return run_and_get_report(
        ingest, download, new_folder(spark, "raw"), new_folder(spark, "lake")
    )
