"""Test that shards are balanced, complete, deterministic and uniformly shuffled."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankcast.llm import queries
from rankcast.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import make_docs_df


def assert_shards_balanced_and_contiguous(rows, n_shards):
    sizes = [
        len(rows) // n_shards + (shard < len(rows) % n_shards)
        for shard in range(n_shards)
    ]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize("sizes", [[0, 7, 1, 0, 30], [10**7] * 3000])
def test_communication_matrix_has_exact_marginals_at_any_size(sizes):
    matrix = sample_communication_matrix(sizes, 7, seed=1)
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sizes
    assert np.ptp(matrix.sum(axis=0)) <= 1


def test_communication_matrix_is_hypergeometric():
    draws = Counter(
        sample_communication_matrix([6, 394], 2, seed)[0, 0] for seed in range(4000)
    )
    for count in range(7):
        probability = (
            math.comb(200, count) * math.comb(200, 6 - count) / math.comb(400, 6)
        )
        assert draws[count] / 4000 == pytest.approx(probability, abs=0.025)


@pytest.mark.parametrize("shards", [3, 40])
def test_assigns_shard_and_slot_to_every_edge_case_row(spark, shards):
    docs = corpora.make_edge_case_docs()
    df = corpora.add_conflicting_columns(make_docs_df(spark, docs), "shard", "slot")
    df = df.withColumn("tags", F.create_map(F.lit("id"), "doc_id"))
    actual = shuffle_into_shards(df, shards).collect()
    assert_shards_balanced_and_contiguous(actual, shards)
    assert_same_rows([(row.doc_id, row.text) for row in actual], docs)
    assert corpora.conflicting_columns_preserved(actual)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, tmp_path):
    df = spark.range(4000)
    write_shards(shuffle_into_shards(df, 4), str(tmp_path / "shards"))
    baseline_pdf = (
        spark.read.parquet(str(tmp_path / "shards"))
        .select("id", "shard", "slot")
        .toPandas()
    )
    assert_same_rows(
        shuffle_into_shards(df.repartition(7), 4), baseline_pdf.itertuples(index=False)
    )
    reseeded_pdf = shuffle_into_shards(df, 4, seed=1).toPandas()
    correlations = baseline_pdf.merge(reseeded_pdf, on="id").corr().to_numpy()
    assert np.abs(correlations - np.eye(5)).max() < 0.06


def test_duplicate_rows_are_shuffled_independently(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) as id")
    actual = shuffle_into_shards(df, 10).collect()
    assert_shards_balanced_and_contiguous(actual, 10)
    assert_same_rows(shuffle_into_shards(df.repartition(7), 10), actual)
    duplicates_per_shard = Counter(row.shard for row in actual if row.id == 0)
    assert all(60 < duplicates_per_shard[shard] < 140 for shard in range(10))

    pairs_df = shuffle_into_shards(spark.range(4000).selectExpr("id div 2 as id"), 10)
    n_colocated_pairs = 4000 - pairs_df.select("id", "shard").distinct().count()
    assert n_colocated_pairs / 2000 == pytest.approx(1 / 10, abs=0.03)


def test_query_avoids_python_operators_and_preserves_all_texts(spark, small_dir):
    result_df = queries.shuffled_shards(spark, small_dir)
    actual = result_df.collect()
    assert_shards_balanced_and_contiguous(actual, 40)
    texts = [
        (doc_id, text.encode()) for doc_id, text in corpora.read_sample_docs(small_dir)
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
