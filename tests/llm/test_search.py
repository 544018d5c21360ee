from __future__ import annotations

import math
import random

import duckdb
import pytest

from reviewlake.llm import search
from tests.llm import corpus
from tests.support import collect_sorted_rows, get_sql_path

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list, vectors: list, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return sorted(neighbours)


def test_sample_embeddings_match_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(
        get_sql_path(search.nearest_embeddings).read_text()
    ).fetchall()
    result_df = search.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


@pytest.mark.parametrize(("largest", "k"), [(0, 3), (1, 7), (40, 500), (10**8, 2)])
def test_tiled_top_k_matches_brute_force_with_ties_and_large_scores(spark, largest, k):
    rng = random.Random(largest)
    rows = [
        (i, [rng.randint(-largest, largest) for _ in range(4)]) for i in range(-20, 60)
    ]
    rows += [(i, rows[0][1]) for i in range(60, 100)]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = search.top_k(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k, block_rows=25
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        [row for row in rows if row[0] % 3 == 0], rows, k
    )


def test_handles_edge_case_inputs(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [(0, [0.5, -0.01]), (1, [1.0]), (1, [1.0]), (2, []), (None, [1.0, 1.0])]
    rows += list(enumerate(invalid_embeddings, 3))
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = corpus.add_conflicting_columns(
        search.quantise_embeddings(embeddings_df), "low", "square", "score"
    )
    valid_rows = [(0, [32, -1]), (1, [64]), (2, [])]
    assert collect_sorted_rows(
        search.top_k(vectors_df, vectors_df, 5)
    ) == brute_force_top_k(valid_rows, valid_rows, 5)
    assert search.top_k(vectors_df, vectors_df.limit(0), 5).count() == 0
    assert search.top_k(vectors_df.limit(0), vectors_df, 5).count() == 0
