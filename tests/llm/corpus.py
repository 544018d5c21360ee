"""Helpers for building small test corpora, and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` words of synthetic text, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        suffix = "".join(
            ascii_lowercase[int(digit)] for digit in str(rng.randrange(vocabulary))
        )
        return rng.choice(["the", "of", *[f"w{suffix}"] * 7]) + rng.choice(
            [".", *[""] * 9]
        )

    return " ".join(generate_word() for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two WORDS  ",
    "Ünï İstanbul ΟΔΟΣ 😀 日本語 no\u00a0break\u2028line e\u0301 \x1c\x85\ufeff\x00 end",
    "same line\nsame line\n\n \nsame line\r\n",
    "x" * 200_000,
    generate_text(0, 60_000),
]


def make_document(doc_id: int | None, text: str | None, lang=None, source=None) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts, first_id: int = 0) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, first_id)]


def create_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))


def write_corpus(folder: Path, rows: list[dict]) -> str:
    """Write rows to the ``documents`` table under ``folder`` as three Parquet files."""
    (folder / "documents.parquet").mkdir(parents=True)
    for part in range(3):
        table = pa.Table.from_pylist(rows[part::3], DOCUMENTS_SCHEMA)
        pq.write_table(table, folder / "documents.parquet" / f"{part}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with an operator's own names, common temporary names and names that need quoting."""
    conflicting_names = [
        *names,
        "row",
        "key",
        "hash",
        "count",
        "rank",
        "offset",
        "a.b",
        "tick`",
    ]
    return df.withColumns(dict.fromkeys(conflicting_names, lit("mine")))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
