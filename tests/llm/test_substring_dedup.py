"""Test substring deduplication against brute-force n-gram counting."""

import hashlib
import random
from collections import Counter

import pytest

from rankcast.llm import queries, statements
from rankcast.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import make_docs_df, random_text, words_of


def brute_force_substring_dedup(docs, window):
    """Yield each document's id, word count, removed word count and remaining text."""
    words_by_doc = [words_of(text) for _, text in docs]
    ngrams_by_doc = [
        [tuple(ws[i : i + window]) for i in range(len(ws) - window + 1)]
        for ws in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(
        docs, words_by_doc, ngrams_by_doc, strict=True
    ):
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), deduped_text


def summarize_rows(rows):
    return [
        (r.doc_id, r.n_words, r.n_removed, " ".join(words_of(r.text))) for r in rows
    ]


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 4000), (4, 9), (11, 2)])
def test_finds_overlapping_and_nested_repeats_across_shards(spark, window, vocabulary):
    rng = random.Random(window)
    docs = [(n, random_text(rng, rng.randrange(60), vocabulary)) for n in range(150)]
    actual = remove_repeated_passages(
        make_docs_df(spark, docs), window, shard_bytes=4000
    ).collect()
    assert_same_rows(summarize_rows(actual), brute_force_substring_dedup(docs, window))


def test_handles_edge_case_rows_and_excerpts_of_frequent_passage(spark):
    rng = random.Random(2)
    passage = random_text(rng, 90).split()
    long_text = random_text(rng, 5000)
    excerpts = [
        " ".join(passage[rng.randrange(40) : rng.randrange(50, 91)]) for _ in range(200)
    ]
    docs = [
        (n, f"{random_text(rng, n % 7)} {excerpt} {random_text(rng, n % 5)}")
        for n, excerpt in enumerate(excerpts)
    ]
    docs += [
        *corpora.make_edge_case_docs(),
        (700, long_text),
        (701, f"before {long_text} after"),
    ]
    df = corpora.add_conflicting_columns(make_docs_df(spark, docs), "n_words", "shard")
    df = df.selectExpr(
        "*", "map('id', doc_id) as tags", "now() as seen", "null as nothing"
    )
    actual = remove_repeated_passages(df, shard_bytes=80_000).collect()
    assert_same_rows(summarize_rows(actual), brute_force_substring_dedup(docs, 35))
    assert corpora.conflicting_columns_preserved(actual)
    assert all((row.doc_id, row.text) in docs for row in actual if not row.n_removed)


def test_heavily_duplicated_row_does_not_skew_partitions(spark, nothing_is_small):
    rng = random.Random(3)
    duplicate_text = random_text(rng, 50)
    docs = [(None, duplicate_text)] * 300 + [
        (n, random_text(rng, 50)) for n in range(600)
    ]
    docs.append((600, f"before {duplicate_text} after"))
    deduped_df = remove_repeated_passages(make_docs_df(spark, docs), shard_bytes=32_000)
    actual = deduped_df.selectExpr("*", "spark_partition_id() as task").collect()
    assert_same_rows(summarize_rows(actual), brute_force_substring_dedup(docs, 35))
    assert max(Counter(row.task for row in actual).values()) < 150


def test_preserves_whitespace_of_remaining_words(spark):
    docs = list(
        enumerate([" a\tb x y z\nc\n", "x y z  d", "e\n\nx  y z\n", "x y z", "X y z"])
    )
    actual = (
        remove_repeated_passages(make_docs_df(spark, docs), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [" a\tb c\n", "d", "e\n", "", "X y z"]
    assert [row.removed_spans for row in actual] == [
        [(2, 5)],
        [(0, 3)],
        [(1, 4)],
        [(0, 3)],
        [],
    ]


def test_query_hashes_deduplicated_text(spark, odd_dir):
    expected = [
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in brute_force_substring_dedup(
            corpora.read_sample_docs(odd_dir), 35
        )
    ]
    actual = queries.repeated_passages(spark, odd_dir).toArrow()
    assert_same_rows(actual.drop_columns("removed_spans"), expected)
    sql_result = corpora.run_documents_sql(odd_dir, statements.REPEATED_PASSAGES_SQL)
    assert sorted(map(str, actual.to_pylist())) == sorted(
        map(str, sql_result.to_pylist())
    )
