"""Test approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from rankcast.llm import queries
from rankcast.llm.neighbours import (
    CollisionIndex,
    SearchConfig,
    find_nearest_neighbours,
)
from tests.compare import assert_same_rows
from tests.llm import corpora


def find_exact_neighbours(vectors, query_id):
    order = np.argsort(
        np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
    )
    return order[order != query_id][:10]


def recall(neighbours, vectors):
    query_ids = range(0, len(vectors), 100)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in find_exact_neighbours(vectors, query_id)
    }
    for row in neighbours:
        distance = np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id])
        assert row.score == pytest.approx(distance, abs=1e-12)
    assert len(neighbours) == len(expected)
    return len(expected & {(row.query_id, row.vec_id) for row in neighbours}) / len(
        expected
    )


@pytest.mark.parametrize("scale", [1e-12, 1.0, 1e12])
def test_search_verifies_few_candidates_on_unclustered_data(scale):
    vectors = np.random.default_rng(1).standard_normal((5000, 64)) * scale
    index = CollisionIndex(np.arange(5000), vectors, SearchConfig())
    neighbour_ids = [
        index.search(query_id, vectors[query_id])[0] for query_id in range(30)
    ]
    hits = [
        np.isin(find_exact_neighbours(vectors, query_id), ids)
        for query_id, ids in enumerate(neighbour_ids)
    ]
    assert np.mean(hits) >= 0.93
    assert index.verified < 0.2 * 30 * 5000


def test_merges_blocks_and_breaks_ties_by_id(spark):
    vectors = np.random.default_rng(2).standard_normal((3000, 16))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(vectors)})
    )
    config = SearchConfig(block_vectors=700, block_queries=20)
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id % 100 = 0"), config
    ).collect()
    assert recall(neighbours, vectors) >= 0.95
    duplicates = sorted(
        (row.rank, row.vec_id) for row in neighbours if row.query_id == 300
    )
    assert duplicates == list(enumerate(range(0, 30, 3), 1))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [9.0, 9.0]),
        (2, [4.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings = [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])]
    embeddings = spark.createDataFrame(
        embeddings, "vec_id long, embedding array<float>"
    )
    embeddings = corpora.add_conflicting_columns(embeddings, "score", "query_id")
    neighbours_df = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id not in (1, 2)")
    )
    assert_same_rows(neighbours_df, [(0, 1, 1, 2.0), (0, 2, 2, 5.0)])


def test_query_recall_is_at_least_90_percent(spark, medium_dir):
    rows = (
        queries.read_table(spark, medium_dir, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert (
        recall(queries.embedding_neighbours(spark, medium_dir).collect(), vectors)
        >= 0.9
    )
