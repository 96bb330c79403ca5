"""Test the pipeline stages on synthetic cases and every query on empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rankcast.llm import queries
from rankcast.llm.segmentation import load_vocabulary, segment
from rankcast.sources.scratch import stage_as_parquet
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, make_docs_df, random_text


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings"):
        empty_df = queries.read_table(spark, small_dir, name).limit(0)
        empty_df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_changes_only_targeted_documents(spark, small_dir):
    rng = random.Random(7)
    clean, original, passage_a, passage_b, unique_a, unique_b = (
        random_text(rng, 120) for _ in range(6)
    )
    texts = {
        1: f" {clean}\n\n",
        2: original,
        3: original,
        4: apply_random_edits(rng, original, 1),
        5: f"{unique_a}\n{passage_a}",
        6: f"{passage_b} {unique_b}",
        7: f"{passage_a} {passage_b}",
        # Fake password, used only for this test.
        8: "w1 password: made-up-value w2",
    }
    docs = [
        (*doc, "ww" if doc[0] else None)
        for doc in (*texts.items(), *corpora.make_edge_case_docs())
    ]
    df = make_docs_df(spark, docs, "lang").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    df = corpora.add_conflicting_columns(
        df, "score", "n_words", "findings", "component_id"
    )
    results = []
    for name, stage_fn in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_df, df = df, stage_as_parquet(stage_fn(spark, df, small_dir), name)
        assert df.dtypes == input_df.dtypes
        results.append(df.collect())
        assert corpora.conflicting_columns_preserved(results[-1])
        assert all(row.n_chars == len(row.text) for row in results[-1])

    filtered, doc_deduped, passage_deduped, masked = (
        {row.doc_id: row.text for row in rows} for rows in results
    )
    assert {doc[0] for doc in docs} - filtered.keys() == {800, 801, 802, 805}
    assert filtered.keys() - doc_deduped.keys() == {3, 4, 804}
    assert [row.doc_id for row in results[1]].count(900) == 1
    assert doc_deduped.keys() - passage_deduped.keys() == {7, 809}
    assert [passage_deduped[n] for n in (1, 2, 5, 6, 8)] == [
        texts[1],
        original,
        unique_a,
        unique_b,
        texts[8],
    ]
    assert [masked[n] for n in (1, 8)] == [texts[1], "w1 password: [SECRET] w2"]
    batch_plan = corpus_pipeline.pack_batches(spark, df, small_dir).collect()
    expected_tokens = sum(
        len(row.ids) + 1 for row in segment(df, load_vocabulary(), 1).collect()
    )
    assert sum(row.n_tokens for row in batch_plan) == expected_tokens


def test_language_filter_keeps_documents_with_passage_shared_by_all_languages(
    spark, small_dir
):
    # The four languages and the shared passage are synthetic.
    text_by_lang = {
        lang: f"{lang} {lang * 2} " * 5 for lang in ("ba", "ki", "lo", "mu")
    }
    texts = [
        (text + suffix, lang)
        for lang, text in text_by_lang.items()
        for suffix in ("", "zeze tete " * 100)
    ]
    unknown = [("你好", None), ("12 34", None), (None, None)]
    docs_df = make_docs_df(
        spark, [(n, *doc) for n, doc in enumerate(texts + unknown)], "lang"
    )
    filtered_rows = corpus_pipeline.keep_known_languages(
        spark, docs_df, small_dir
    ).collect()
    assert sorted((row.text, row.lang) for row in filtered_rows) == sorted(texts)


def test_language_filter_without_labels_keeps_texts_containing_letters(
    spark, small_dir
):
    docs_df = make_docs_df(
        spark, [(1, "word", None), (2, "12", None), (3, None, None)], "lang"
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, small_dir)
    assert [row.doc_id for row in filtered_df.collect()] == [1]


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_classes,
        queries.best_segmentations,
        queries.shuffled_shards,
        queries.language_model_scores,
        queries.length_batches,
        queries.document_languages,
        queries.quality_verdicts,
        queries.embedding_neighbours,
        queries.secret_spans,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
