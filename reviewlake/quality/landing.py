"""Pre-load checks that the raw datasets have landed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, count, lit, xxhash64

from reviewlake.sources.raw_zone import RawZone
from reviewlake.sources.schemas import DATASETS


class MissingInputError(FileNotFoundError):
    """Raised when a required dataset is missing from the raw zone or is empty."""


def audit(raw_zone: RawZone, datasets: Sequence[str] = tuple(DATASETS)) -> DataFrame:
    """Return ``(dataset, n_files, n_bytes, present)`` per dataset, using only file listings."""
    return _list_dataset_files(raw_zone, datasets).drop("fingerprint")


def require_landed(
    raw_zone: RawZone, datasets: Sequence[str], allow_empty: bool = False
) -> dict:
    """Raise `MissingInputError` unless all the datasets are present.

    Returns a fingerprint of each dataset's files, which changes when the dataset is redelivered.
    """
    file_stats = _list_dataset_files(raw_zone, datasets).collect()
    empty = [row.dataset for row in file_stats if not row.present]
    missing = [name for name in empty if not (allow_empty and raw_zone.locate(name))]
    if missing:
        raise MissingInputError(
            f"Missing or empty under {raw_zone.root}: {', '.join(missing)}"
        )
    return {row.dataset: row.fingerprint for row in file_stats}


def _list_dataset_files(raw_zone: RawZone, datasets: Sequence[str]) -> DataFrame:
    agg_exprs = (
        count("*").alias("n_files"),
        coalesce(F.sum("length"), lit(0)).alias("n_bytes"),
        (count("*") > 0).alias("present"),
        bit_xor(xxhash64("path", "length", "modificationTime")).alias("fingerprint"),
    )
    file_stats = [
        raw_zone.list_files(name).agg(lit(name).alias("dataset"), *agg_exprs)
        for name in datasets
    ]
    return reduce(DataFrame.unionByName, file_stats)
