"""Test language identification on synthetic languages and held-out documents."""

import zlib

import pytest

from rankcast.llm import queries
from rankcast.llm.language import fit_language_model
from tests.llm import corpora
from tests.llm.corpora import make_docs_df

# Two synthetic languages. "kikiki" resembles the second language but belongs to the first.
TRAINING_DOCS = [
    (1, "bobo lobo bolo both kikiki", "oo"),
    (2, "kikikiki tikikiki kikikiti both ñiñi", "ii"),
    (3, "zzz unlabelled", None),
    (4, None, "xx"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_docs_df(spark, TRAINING_DOCS, "lang"))


def test_prediction_backs_off_from_words_to_shorter_ngrams(spark, model):
    expected = {
        "kikiki": "oo",
        "kikikikiki": "ii",
        "LOBO, 12!": "oo",
        "xlox": "oo",
        "Ñ": "ii",
    }
    predictions = model.predict(
        make_docs_df(spark, list(enumerate(expected)))
    ).collect()
    assert {row.text: row.lang_pred for row in predictions} == expected
    assert model.languages == ["ii", "oo"]


def test_known_words_score_by_frequency_and_ties_pick_first_language(spark, model):
    predictions = model.predict(
        make_docs_df(spark, [(1, "both"), (2, "你好"), (3, "bobo")])
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:2]] == [
        ("ii", 0.5),
        ("ii", 0.5),
    ]
    # Word frequency is 1/5 in "oo"; "ii" gets a count of 0.25 over the longer text's 37 bigrams.
    assert predictions[2].score == pytest.approx((1 / 5) / (1 / 5 + 0.25 / 37))


def test_predict_handles_edge_case_rows(spark, model):
    docs = [*corpora.make_edge_case_docs(), (1, "́ ?!")]
    predictions = model.predict(
        corpora.add_conflicting_columns(make_docs_df(spark, docs), "score")
    ).collect()
    assert len(predictions) == len(docs) and corpora.conflicting_columns_preserved(
        predictions
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (0.5 <= row.score <= 1)


def test_predicts_undetermined_without_labelled_text(spark):
    docs_df = make_docs_df(spark, TRAINING_DOCS[2:], "lang")
    predictions = fit_language_model(docs_df).predict(docs_df).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0.0)] * 2


def test_small_sample_limits_model_size_and_keeps_all_languages(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir)
    small_model = fit_language_model(docs_df, sample_bytes=20_000)
    assert (
        small_model.languages == ["de", "en", "es", "fr"]
        and len(small_model.features) < 60_000
    )
    assert (
        small_model.predict(docs_df).filter("lang = lang_pred").count()
        > 0.95 * docs_df.count()
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir).select("doc_id", "lang")
    predictions = (
        queries.document_languages(spark, medium_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    hits = [row.lang == row.lang_pred for row in predictions if row.held_out]
    assert sum(hits) >= 0.98 * len(hits) > 100
