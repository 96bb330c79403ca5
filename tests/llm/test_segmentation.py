"""Test n-best segmentation against a reference dynamic program, and round-trip decoding."""

from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankcast.llm import queries, segmentation
from rankcast.llm.lattice import UNITS_PER_NAT, Lattice, Vocabulary
from tests.llm import corpora
from tests.llm.corpora import make_docs_df


@pytest.fixture(scope="module")
def vocabulary():
    return segmentation.load_vocabulary()


def compute_lowest_costs(vocabulary, text, n_best):
    """Return the ``n_best`` lowest segmentation costs by tracking the best costs per prefix."""
    costs = [[0]]
    for end in range(1, len(text) + 1):
        candidates, char_bytes = [], text[end - 1].encode()
        for start in range(max(0, end - vocabulary.longest), end):
            if piece := vocabulary.pieces.get(text[start:end].encode()):
                candidates += [cost + piece[1] for cost in costs[start]]
        if char_bytes not in vocabulary.pieces:
            byte_fallback_cost = sum(vocabulary.bytes[byte][1] for byte in char_bytes)
            candidates += [cost + byte_fallback_cost for cost in costs[-1]]
        costs.append(sorted(candidates)[:n_best])
    return costs[-1]


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text("abé?", min_size=1, max_size=7), min_size=1, max_size=3))
def test_search_enumerates_segmentations_in_cost_order_with_ties(words):
    pieces = [
        piece.encode() for piece in ("a", "b", "ab", "ba", "aa", "aba", "aé", "bb")
    ]
    piece_bytes = [*(bytes([byte]) for byte in range(256)), *pieces]
    scores = -np.array([9.0] * 256 + [1, 1, 2, 2, 2, 2, 5, 3])
    tiny_vocab = Vocabulary(
        piece_bytes, scores, list(range(256, len(piece_bytes))), list(range(256))
    )
    lattice = Lattice(tiny_vocab, pa.array([f" {word}".encode() for word in words]))
    results = list(islice(lattice.search(list(range(len(words)))), 40))
    text = "".join(f" {word}" for word in words)
    assert [loss + lattice.costs.sum() for loss, _ in results] == compute_lowest_costs(
        tiny_vocab, text, 40
    )
    paths = [
        tuple(piece for word in segmented_words for piece in word)
        for _, segmented_words in results
    ]
    assert len(set(paths)) == len(paths) and paths[0] == tuple(lattice.ids)
    assert {b"".join(piece_bytes[piece] for piece in path) for path in paths} == {
        text.encode()
    }


def test_edge_case_segmentations_are_optimal_and_round_trip(spark, vocabulary):
    docs = [
        *corpora.make_edge_case_docs()[:7],
        (1, "  Hello,   wonderful world\n<s> 你好 "),
        (2, "a"),
        (2, "a"),
    ]
    docs += [(3, "unbelievable " * 800), (None, "x" * 3000)]
    df = segmentation.segment(
        corpora.add_conflicting_columns(make_docs_df(spark, docs), "ids"), vocabulary, 6
    )
    alternative_ids = F.transform(
        "alternatives", lambda x: segmentation.apply_edits(F.col("ids"), x.edits)
    )
    df = df.withColumn("spellings", F.array_prepend(alternative_ids, F.col("ids")))
    actual = df.withColumn(
        "size", segmentation.count_pieces("text", vocabulary)
    ).collect()
    assert len(actual) == len(docs) and corpora.conflicting_columns_preserved(actual)
    for row in actual:
        if row.text is None:
            assert (row.ids, row.score, row.alternatives, row.size) == (
                None,
                None,
                None,
                0,
            )
            continue
        assert row.round_trip
        expected = compute_lowest_costs(
            vocabulary, f" {row.text}" if row.text else "", 6
        )
        scores = [row.score, *(alternative.score for alternative in row.alternatives)]
        assert [-score * UNITS_PER_NAT for score in scores] == expected
        assert [sum(vocabulary.costs[ids]) for ids in row.spellings] == expected
        assert len(set(map(tuple, row.spellings))) == len(expected) and row.size == len(
            row.ids
        )
    exploded_df = df.select("text", F.explode_outer("spellings").alias("ids"))
    decoded = exploded_df.select(
        "text", segmentation.decode("ids", vocabulary)
    ).collect()
    assert all(text == decoded_text for text, decoded_text in decoded)


def test_decode_handles_special_ids_invalid_ids_and_partial_utf8(spark, vocabulary):
    word_id = vocabulary.pieces[b" word"][0]
    lead_byte_id = vocabulary.bytes[0xC3][0]
    df = spark.createDataFrame(
        [([1, word_id, None, -5, 10**6, 2],), ([lead_byte_id],)], "ids array<int>"
    )
    decoded = df.select(segmentation.decode("ids", vocabulary)).collect()
    assert [text for (text,) in decoded] == ["word", "�"]


def test_query_ids_decode_with_sentencepiece(spark, small_dir):
    model = sentencepiece.SentencePieceProcessor(
        model_file=segmentation.default_model_file()
    )
    actual = queries.best_segmentations(spark, small_dir).collect()
    decoded = {row.doc_id: model.decode(row.ids) for row in actual}
    assert decoded == dict(corpora.read_sample_docs(small_dir))
    assert all(row.round_trip for row in actual)
