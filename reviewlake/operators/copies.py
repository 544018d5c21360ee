"""Row numbering for exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from reviewlake.session import shuffle_partitions

# Maximum number of duplicates of one row that a task generates per chunk.
CHUNK_ROWS = 100_000


def number_duplicates(rows: DataFrame, name: str) -> DataFrame:
    """Add a bigint column that numbers the duplicates of each row, starting at 1.

    A window would send all duplicates to one task. Instead they are aggregated to a count before
    the shuffle and then exploded again, with very frequent rows split into chunks across tasks.
    """
    counts = rows.groupBy(rows.columns).agg(count("*").alias("_copies"))
    small = counts.filter(col("_copies") <= CHUNK_ROWS).withColumn(
        "_first", lit(1).cast("long")
    )
    chunked = (
        counts.filter(col("_copies") > CHUNK_ROWS)
        .withColumn("_first", explode(sequence(lit(1), "_copies", lit(CHUNK_ROWS))))
        .repartition(shuffle_partitions(rows.sparkSession), "_first", *rows.columns)
    )
    row_numbers = sequence("_first", least("_copies", col("_first") + CHUNK_ROWS - 1))
    return small.unionByName(chunked).select(
        *rows.columns, explode(row_numbers).alias(name)
    )
