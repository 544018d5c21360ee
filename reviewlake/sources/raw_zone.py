"""The raw zone, where datasets are staged before being loaded into the lake."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlake.sources import files, formats
from reviewlake.sources.schemas import DATASETS, FORMATS
from reviewlake.sources.screening import InvalidFileTracker, screen


@dataclass(frozen=True)
class RawZone:
    """Staging area for businesses, check-ins and tips (CSV), and reviews and users (JSON Lines).

    Each dataset is stored in a folder named after it. If that is missing, reads fall back to files
    directly under the root that end in the dataset's name and format, such as ``export_tip.csv``.
    CSV files of datasets in ``split_csv`` are split across tasks and must not have multiline values.
    """

    spark: SparkSession
    root: str
    infer_schemas: bool = False
    split_csv: Collection[str] = ()

    def folder(self, dataset: str) -> str:
        """Return the folder that a dataset is written to."""
        return files.join(self.root, dataset)

    def locate(self, dataset: str) -> list[str]:
        """Return a dataset's input paths, or an empty list if it has not arrived."""
        if files.exists(self.spark, self.folder(dataset)):
            return [self.folder(dataset)]
        suffix = f"{dataset}.{FORMATS[dataset]}"
        names = files.list_names(self.spark, self.root)
        return [files.join(self.root, name) for name in names if name.endswith(suffix)]

    def list_files(self, dataset: str) -> DataFrame:
        """List the ``path``, ``length`` and ``modificationTime`` of a dataset's non-empty data files.

        No content is read. Marker and checksum files, which start with ``_`` or ``.``, are excluded.
        """
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(self.locate(dataset)).drop("content").filter("length > 0")

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset, using the header for CSV and a declared or inferred schema for JSON Lines.

        Declared CSV columns come first, in schema order, regardless of their order in the file.
        """
        paths = self.locate(dataset)
        if not paths:
            raise FileNotFoundError(f"No {dataset} data under {self.root}")
        if FORMATS[dataset] == "csv":
            df = formats.read_csv(
                self.spark, paths, multi_line=dataset not in self.split_csv
            )
            declared_fields = [
                field for field in DATASETS[dataset] if field.name in df.columns
            ]
            return df.to(
                StructType(
                    declared_fields + [f for f in df.schema if f not in declared_fields]
                )
            )
        schema = None if self.infer_schemas else DATASETS[dataset]
        return formats.read_json_lines(self.spark, paths, schema)

    def read_screened(
        self, dataset: str, tracker: InvalidFileTracker | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return a JSON dataset's valid rows and its quarantined lines (malformed or missing an ID)."""
        schema = self.read(dataset).drop("_corrupt_record").schema
        missing_fields = [
            field for field in DATASETS[dataset] if field.name not in schema.names
        ]
        text_df = self.spark.read.text(self.locate(dataset), recursiveFileLookup=True)
        lines = text_df.select("_metadata.file_name", text_df["value"].alias("line"))
        validation_schema = StructType([*schema, *missing_fields])
        accepted, quarantined = screen(
            lines, dataset, validation_schema, faults=tracker
        )
        return accepted.select("record.*").to(schema), quarantined

    def land(self, dataset: str, df: DataFrame) -> None:
        """Overwrite a dataset with ``df``, in the dataset's file format."""
        write = (
            formats.write_csv if FORMATS[dataset] == "csv" else formats.write_json_lines
        )
        write(df, self.folder(dataset))

    def land_lines(self, dataset: str, lines: DataFrame) -> None:
        """Overwrite a dataset with the unparsed text in the ``line`` column."""
        lines.select("line").write.mode("overwrite").text(
            self.folder(dataset), compression="none"
        )
