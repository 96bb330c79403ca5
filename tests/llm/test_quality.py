"""Test the quality rules against a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

from rankcast.llm import queries
from rankcast.llm.quality import apply_quality_rules
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import make_docs_df, words_of

COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    " n_removed_lines n_removed_words text"
).split()


def normalize_line(line):
    return " ".join(words_of(re.sub("[0-9]+", "0", line.lower())))


def compute_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def brute_force_quality_filter(docs):
    texts_by_host_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in docs:
        texts_by_host[host].add(text)
        for line in filter(words_of, (text or "").split("\n")):
            texts_by_host_line[host, normalize_line(line)].add(text)
    for doc_id, text, host in docs:
        threshold, lines = min(10, max(2, 0.3 * len(texts_by_host[host]))), (
            text or ""
        ).split("\n")
        kept_lines = [
            line
            for line in lines
            if len(texts_by_host_line[host, normalize_line(line)]) <= threshold
        ]
        n_words, *other_metrics, failed = compute_quality_metrics(text or "")
        n_removed_words = n_words - len(words_of("\n".join(kept_lines)))
        is_kept = (
            not failed
            and n_words - n_removed_words >= 10
            and 2 * n_removed_words <= n_words
        )
        cleaned = text and "\n".join(kept_lines)
        yield doc_id, n_words, *other_metrics, failed, is_kept, len(lines) - len(
            kept_lines
        ), n_removed_words, cleaned


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(
    spark, nothing_is_small
):
    rng = random.Random(1)

    def make_line(n_words):
        return " ".join("".join(rng.choices("abcdefgh#", k=6)) for _ in range(n_words))

    footer = make_line(12)
    duplicate_text = make_line(30)
    docs = [
        (n, f"{make_line(n)}\n\nPage  {n} of 40\r\n{footer}", "large")
        for n in range(40)
    ]
    docs += [(50, f"{make_line(20)}\n{footer.upper()}\n{footer}\n{footer}", "large")]
    docs += [
        (60, f"{make_line(20)}\n{footer}", "other"),
        *((n, duplicate_text, "other") for n in range(61, 80)),
    ]
    docs += [(n, f"menu\n{make_line(20)}", "small") for n in range(90, 93)]
    docs += [(*doc, None) for doc in corpora.make_edge_case_docs()]
    df = corpora.add_conflicting_columns(
        make_docs_df(spark, docs, "source"), "kept", "n_words", "line"
    )
    actual = apply_quality_rules(df).collect()
    assert_same_rows(
        [[row[name] for name in COLUMNS] for row in actual],
        brute_force_quality_filter(docs),
    )
    assert corpora.conflicting_columns_preserved(actual)
    results_by_id = {row.doc_id: (row.kept, row.n_removed_lines) for row in actual}
    expected = {
        15: (False, 2),
        16: (True, 2),
        60: (True, 0),
        61: (True, 0),
        90: (True, 1),
    }
    assert {doc_id: results_by_id[doc_id] for doc_id in expected} == expected


def test_query_matches_brute_force(spark, small_dir):
    docs = (
        queries.read_table(spark, small_dir)
        .select("doc_id", "text", "source")
        .collect()
    )
    expected = [row[:-1] for row in brute_force_quality_filter(docs)]
    assert_same_rows(queries.quality_verdicts(spark, small_dir), expected)
