"""Test the suffix tree language model against a reference implementation and on unseen text."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from rankcast.llm import key_filter, queries, suffix_tree
from rankcast.llm.suffix_tree import SuffixTree, SuffixTreeConfig
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import make_docs_df

END_TOKEN = None


def tokenize(text):
    return [*corpora.words_of(corpora.lower(text)), END_TOKEN]


def tokens_with_context(text, depth):
    """Return (context, token) pairs, with a leading ``END_TOKEN`` marking the start of the text."""
    tokens = [END_TOKEN, *tokenize(text)]
    return [
        (tuple(tokens[max(0, i - depth) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


class ReferenceSuffixTree:
    """Pure-Python reference for ``SuffixTree`` that counts every context in dictionaries."""

    def __init__(self, texts, rules=SuffixTreeConfig()):
        self.rules = rules
        self.followers = defaultdict(Counter)
        for text, n_copies in Counter(texts).items():
            for history, token in tokens_with_context(text, rules.max_depth):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][token] += n_copies
        self.counts = self.followers.pop((), Counter())
        self.total, self.types = self.counts.total(), len(self.counts)
        self.stored = {
            context: frequent
            for context, counts in self.followers.items()
            if (
                frequent := {
                    token: n for token, n in counts.items() if n >= rules.min_count
                }
            )
        }
        self.totals = {
            context: self.followers[context].total() for context in self.stored
        }
        diverging = filter(self.diverges, self.stored)
        self.nodes = {
            context[start:] for context in diverging for start in range(len(context))
        }

    def smoothed(self, context, token):
        discount = self.rules.discount
        if not context:
            pseudocount = discount * self.types / (self.types + 1)
            return (max(self.counts[token] - discount, 0) + pseudocount) / self.total
        stored = self.stored[context]
        if token in stored:
            return (stored[token] - discount) / self.totals[context]
        backoff_mass, suffix_mass = (
            1 - sum(self.smoothed(c, t) for t in stored) for c in (context, context[1:])
        )
        return backoff_mass / suffix_mass * self.smoothed(context[1:], token)

    def diverges(self, context):
        stored = self.stored[context]
        total = self.totals[context]
        bins = [
            (count, self.smoothed(context[1:], token))
            for token, count in stored.items()
        ]
        bins.append((total - sum(stored.values()), 1 - sum(prob for _, prob in bins)))
        divergence = sum(n * math.log(n / total / prob) for n, prob in bins if n)
        return divergence > self.rules.penalty * len(stored) * math.log(total)

    def probability(self, context, token):
        while context and context not in self.nodes:
            context = context[1:]
        return self.smoothed(context, token)

    def scores(self, text):
        counts = [self.counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((n + 1) / (self.total + self.types + 1)) for n in counts
        )
        log_probs = (
            math.log10(self.probability(*pair))
            for pair in tokens_with_context(text, self.rules.max_depth)
        )
        return len(counts), sum(map(bool, counts)), base_score, sum(log_probs)


def generate_patterned_text(rng):
    """Interleave random words with phrases whose first word determines their last word."""
    phrases = ["Red sky at night", "blue sky at noon", "the cat sat", "a cat ran"]
    return " ".join(
        f"{rng.choice(phrases)} {corpora.random_text(rng, 2, 900)}" for _ in range(8)
    )


def test_scores_match_reference_on_edge_cases_and_reward_word_order(spark):
    rng = random.Random(1)
    training_docs = [
        *((n, generate_patterned_text(rng)) for n in range(100)),
        *corpora.make_edge_case_docs(),
    ]
    unseen_text = generate_patterned_text(rng)
    docs = [
        *training_docs,
        (500, unseen_text),
        (501, " ".join(reversed(unseen_text.split()))),
        (502, "zz END"),
    ]
    tree = SuffixTree.fit(make_docs_df(spark, training_docs))
    reference = ReferenceSuffixTree([text for _, text in training_docs])
    actual = tree.score(
        corpora.add_conflicting_columns(make_docs_df(spark, docs), "score", "word")
    ).collect()
    assert_same_rows(
        actual, [(doc_id, *reference.scores(text)) for doc_id, text in docs]
    )

    by_id = {row.doc_id: row for row in actual}
    assert by_id[500].score > by_id[500].base_score + 20 > by_id[501].score + 20
    assert ("red", "sky", "at") in reference.nodes and (
        "at",
        "night",
    ) not in reference.nodes
    for context in [(), (END_TOKEN,), ("cat",), ("red", "sky", "at")]:
        probs = (
            reference.probability(context, token)
            for token in [*reference.counts, "unknown"]
        )
        assert sum(probs) == pytest.approx(1)


def test_learns_phrase_seen_five_times_among_millions_of_tokens(spark):
    phrase = "red sky at night"
    texts = (
        ["a b " * 5_000] * 620
        + [phrase] * 5
        + ["a rare turn"] * 5
        + ["seen too seldom"] * 4
    )
    docs = list(enumerate([phrase, "a rare turn", "seen too seldom"]))
    scores_df = SuffixTree.fit(make_docs_df(spark, list(enumerate(texts)))).score(
        make_docs_df(spark, docs)
    )
    reference = ReferenceSuffixTree(texts)
    assert (
        reference.total > 6_000_000
        and ("red",) in reference.nodes
        and "rare" in reference.stored[("a",)]
    )
    assert_same_rows(
        scores_df, [(doc_id, *reference.scores(text)) for doc_id, text in docs]
    )


@pytest.mark.parametrize("head_size", [0, 40])
def test_scores_match_reference_with_small_in_memory_head(
    spark, as_if_large, monkeypatch, head_size
):
    monkeypatch.setattr(key_filter, "_MAX_SLOTS", 64)
    rng = random.Random(2)
    training_docs = [
        *((n, generate_patterned_text(rng)) for n in range(100)),
        *corpora.make_edge_case_docs(),
    ]
    docs = [*training_docs, (500, generate_patterned_text(rng)), (501, "zz END")]
    tree = SuffixTree.fit(
        make_docs_df(spark, training_docs), SuffixTreeConfig(head_size=head_size)
    )
    reference = ReferenceSuffixTree([text for _, text in training_docs])
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in docs]
    assert_same_rows(tree.score(make_docs_df(spark, docs)), expected)


def test_looks_up_rare_ngrams_across_shards_without_explode(
    spark, monkeypatch, configure, capsys
):
    rng = random.Random(3)
    training_docs = [(n, generate_patterned_text(rng)) for n in range(60)]
    docs = [
        *training_docs,
        *((n, "red sky at night " * 3) for n in range(100, 200)),
        (500, None),
    ]
    tree = SuffixTree.fit(
        make_docs_df(spark, training_docs), SuffixTreeConfig(head_size=0)
    )
    monkeypatch.setattr(suffix_tree, "_SHARD_TOKENS", 700)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    scores_df = tree.score(make_docs_df(spark, docs))
    scores_df.explain()
    assert "Generate" not in capsys.readouterr().out
    reference = ReferenceSuffixTree([text for _, text in training_docs])
    assert_same_rows(
        scores_df, [(doc_id, *reference.scores(text)) for doc_id, text in docs]
    )


def test_scores_are_zero_without_training_rows(spark):
    tree = SuffixTree.fit(make_docs_df(spark, []))
    assert_same_rows(
        tree.score(make_docs_df(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )


def test_query_fits_training_folds_and_beats_unigram_baseline_on_held_out_fold(
    spark, small_dir
):
    docs = corpora.read_sample_docs(small_dir)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs}
    reference = ReferenceSuffixTree(
        [text for doc_id, text in docs if not held_out[doc_id]]
    )
    scored = ((doc_id, reference.scores(text)) for doc_id, text in docs)
    expected = [
        (n, held_out[n], *scores[:2], reference.total, *scores[2:])
        for n, scores in scored
    ]
    actual = queries.language_model_scores(spark, small_dir).collect()
    assert_same_rows(actual, expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
