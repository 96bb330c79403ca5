"""Test the Jaccard similarity join and its building blocks against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rankcast.llm import queries, statements, voronoi
from rankcast.llm.components import connected_components
from rankcast.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from rankcast.llm.shingle_sets import Sets, overlaps, compute_signatures
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, make_docs_df, random_text


def shingles(text, ngram_size):
    words = corpora.words_of(corpora.lower(text))
    return {
        tuple(words[i : i + ngram_size])
        for i in range(max(len(words) - ngram_size + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold_pct):
    pairs = combinations(enumerate(sets), 2)
    pair_sizes = (
        (i, j, len(a & b), len(a) + len(b)) for (i, a), (j, b) in pairs if a and b
    )
    return {
        (i, j)
        for i, j, overlap, total in pair_sizes
        if 100 * overlap >= threshold_pct * (total - overlap)
    }


def brute_force_jaccard_join(docs, ngram_size, threshold_pct):
    """Yield each document's ID, shingle count, component ID and number of near-duplicates."""
    sets = [shingles(text, ngram_size) for _, text in docs]
    components, degrees = [{i} for i in range(len(docs))], [0] * len(docs)
    for i, j in find_similar_pairs(sets, threshold_pct):
        degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
        if components[i] is not components[j]:
            merged = components[i] | components[j]
            components = [
                merged if n in merged else component
                for n, component in enumerate(components)
            ]
    for (doc_id, _), shingle_set, component, degree in zip(
        docs, sets, components, degrees, strict=True
    ):
        ids = [docs[n][0] for n in component if docs[n][0] is not None]
        yield doc_id, len(shingle_set), min(ids, default=None), degree


def generate_near_duplicate_texts(seed):
    """Generate tight and loose clusters, a long chain of small edits, and very short texts."""
    rng = random.Random(seed)
    tight_base = random_text(rng, 400)
    loose_base = random_text(rng, 90)
    chain = [random_text(rng, 120)]
    for _ in range(120):
        chain.append(f"{chain[-1].split(maxsplit=4)[-1]} {random_text(rng, 4)}")
    texts = [
        apply_random_edits(rng, tight_base, rng.choice([0, 1, 1, 2, 6]))
        for _ in range(80)
    ]
    texts += [apply_random_edits(rng, loose_base, rng.randrange(4)) for _ in range(80)]
    return [
        *texts,
        *chain,
        *(random_text(rng, rng.randrange(1, 9), 2) for _ in range(40)),
    ]


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_similar_sets_always_share_a_signature(percent):
    texts = generate_near_duplicate_texts(percent)
    texts += [" ".join(texts[0].split()[:size]) for size in range(1, 400, 3)]
    sets = Sets.of_texts(pa.array(texts), 3)
    row_indices, hashes = compute_signatures(
        sets, Fraction(percent, 100), pd.Index(np.unique(sets.values)[::3])
    )
    signatures = [set(hashes[row_indices == row]) for row in range(len(texts))]
    pairs = find_similar_pairs([shingles(text, 3) for text in texts], percent)
    assert pairs and all(signatures[i] & signatures[j] for i, j in pairs)


def test_overlaps_are_exact_for_common_and_rare_shingles():
    texts = generate_near_duplicate_texts(1)
    sets = Sets.of_texts(pa.array(texts), 2)
    reference_sets = [shingles(text, 2) for text in texts]
    intersection_sizes, union_sizes = overlaps(sets, sets)
    assert intersection_sizes.tolist() == [
        [len(a & b) for b in reference_sets] for a in reference_sets
    ]
    assert union_sizes[0].tolist() == [
        len(reference_sets[0] | b) for b in reference_sets
    ]


def test_pivots_prune_pairs_within_a_task_without_missing_matches(monkeypatch):
    texts = generate_near_duplicate_texts(2)
    comparison_counts = []

    def spy_overlaps(left, right):
        comparison_counts.append(len(left) * len(right))
        return overlaps(left, right)

    monkeypatch.setattr(voronoi, "overlaps", spy_overlaps)
    monkeypatch.setattr(voronoi, "_TILE_MEMBERS", 24)
    constant_cols = {"region": 0, "slice": 0, "role": voronoi.HOME, "copies": 1}
    members = pa.record_batch(
        {name: [value] * len(texts) for name, value in constant_cols.items()}
        | {
            "key": range(len(texts)),
            "shingles": Sets.of_texts(pa.array(texts), 3).to_arrow(),
        }
    )
    (result,) = voronoi.join_regions(
        Fraction(9, 10), iter([members[:100], members[100:]])
    )
    expected = brute_force_jaccard_join(list(enumerate(texts)), 3, 90)
    degrees = dict(
        zip(result["node"].to_pylist(), result["links"].to_pylist(), strict=True)
    )
    assert degrees == {doc_id: degree for doc_id, *_, degree in expected if degree}
    assert sum(comparison_counts) < len(texts) ** 2 / 4


def test_regions_split_across_tasks_give_exact_components_for_edge_cases(spark):
    docs = [
        *enumerate(generate_near_duplicate_texts(3)),
        *corpora.make_edge_case_docs(),
    ]
    boundary_words = random_text(random.Random(4), 22).split()
    docs += [(500 + size, " ".join(boundary_words[:size])) for size in (22, 20, 17)]
    docs_df = corpora.add_conflicting_columns(make_docs_df(spark, docs), "component_id")
    result = find_near_duplicates(
        docs_df, JaccardJoinConfig(3, 0.9, region_bytes=80_000)
    ).collect()
    actual = [
        (row.doc_id, row.n_shingles, row.component_id, row.n_links) for row in result
    ]
    assert_same_rows(actual, brute_force_jaccard_join(docs, 3, 90))
    assert (522, 20, 520, 1) in actual
    assert corpora.conflicting_columns_preserved(result)


def test_deduplication_keeps_one_row_per_component(spark, nothing_is_small):
    rng = random.Random(5)
    a, b, c, d = (random_text(rng, 100) for _ in range(4))
    docs = [
        (3, a),
        (2, a.upper()),
        (None, a),
        (4, apply_random_edits(rng, a, 1)),
        (5, b),
        (5, b),
        (6, d),
    ]
    docs += [(None, c), (None, c), (7, None), (8, None), (9, "")]
    expected = [
        (2, a.upper()),
        (5, b),
        (6, d),
        (None, c),
        (7, None),
        (8, None),
        (9, ""),
    ]
    assert_same_rows(drop_near_duplicates(make_docs_df(spark, docs)), expected)


def test_deduplication_keeps_min_id_per_component_when_ids_are_unique(
    spark, nothing_is_small
):
    rng = random.Random(8)
    a = random_text(rng, 200)
    b = random_text(rng, 200)
    docs = [
        (3, a),
        (2, a.upper()),
        (None, a),
        (4, apply_random_edits(rng, a, 1)),
        (5, b),
        (6, None),
    ]
    expected = [(2, a.upper()), (5, b), (6, None)]
    assert_same_rows(drop_near_duplicates(make_docs_df(spark, docs)), expected)


def test_contraction_finds_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 300)] + [(7, 7)]
    )
    result_df = connected_components(
        spark.createDataFrame(edges, "node long, other long"), 12
    )
    components = result_df.toPandas().groupby("root")["node"].apply(sorted)
    assert sorted(components) == [list(range(61)), list(range(100, 300))]


def test_connected_components_distributes_edges_across_partitions(spark, monkeypatch):
    edges = [(0, n) for n in range(1, 300)] + list(combinations(range(300, 320), 2))
    edges_df = spark.createDataFrame(edges, "node long, other long")
    partition_sizes = []
    original_map_in_arrow = type(edges_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(edges_df), "mapInArrow", spy_map_in_arrow)
    components = (
        connected_components(edges_df).toPandas().groupby("root")["node"].apply(sorted)
    )
    assert sorted(components) == [list(range(300)), list(range(300, 320))]
    assert max(partition_sizes) < len(edges) / 2


def test_query_matches_reference_sql(spark, odd_dir):
    expected = corpora.run_documents_sql(odd_dir, statements.NEAR_DUPLICATE_CLASSES_SQL)
    assert_same_rows(queries.near_duplicate_classes(spark, odd_dir), expected)
    assert_same_rows(
        expected, brute_force_jaccard_join(corpora.read_sample_docs(odd_dir), 3, 90)
    )
