"""Test the DFA-based secret scanner against Python's ``re`` module.

All credentials in this file are fake.
"""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankcast.llm import automaton, queries
from rankcast.llm.secret_scan import (
    SECRET_RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    mask_secrets,
)
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import make_docs_df

# One fake credential per rule.
EXAMPLE_SECRETS = {
    "assign": "API_Key' = \"not-a-real-key",
    "access": "AKIA" + "X" * 16,
    "hex": "0123456789abcdef" * 2,
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 20,
    "stripe": "sk_live_" + "x" * 24,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxxxx.eyJxxxxxxxxxx.xxxxxxxxxx",
    "bearer": "Bearer " + "x" * 30,
    "url_password": "://user:made-up@",
    "private_key": "-----BEGIN PRIVATE KEY-----\nxxxx\n-----END PRIVATE KEY-----",
}
FRAGMENTS = [
    "token",
    "PassWd",
    "ſecret",
    "=",
    ":",
    " ",
    "'",
    '"',
    "é😀",
    "\n",
    "abc12",
    "AKIA",
    "x",
]
TEXT_PARTS = st.lists(
    st.sampled_from([*FRAGMENTS * 3, *EXAMPLE_SECRETS.values()]), max_size=30
)


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(SECRET_RULES)


def brute_force(text, rules=SECRET_RULES):
    findings = []
    for rule in rules:
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            start, end = match.span("secret" if "secret" in match.re.groupindex else 0)
            if end - start >= rule.min_length:
                findings.append((rule.kind, *match.span(), start, end))
    return sorted(findings, key=lambda finding: finding[1])


def scan_texts(scanner, texts):
    results = scanner.scan(pa.array(texts, pa.string())).to_pylist()
    return [[tuple(finding.values()) for finding in findings] for findings in results]


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXT_PARTS, min_size=1, max_size=4))
def test_single_pass_scan_matches_per_rule_regex_search(scanner, parts):
    texts = list(map("".join, parts))
    assert scan_texts(scanner, texts) == list(map(brute_force, texts))


def test_every_rule_matches_regardless_of_lane_boundaries(scanner):
    for kind, example in EXAMPLE_SECRETS.items():
        texts = ["é" * 3 + " " * padding + example for padding in range(40)]
        actual = [
            [finding[:3] for finding in findings]
            for findings in scan_texts(scanner, texts)
        ]
        assert actual == [
            [(kind, 3 + padding, 3 + padding + len(example))] for padding in range(40)
        ]


def test_discarded_matches_consume_input_and_long_matches_are_not_truncated(scanner):
    texts = ["token=token =abcdefgh", "token=", "abcdefgh", "secret:" + "f" * 20_000]
    long_matches = [("assign", 0, 20_007, 7, 20_007), ("hex", 7, 20_007, 7, 20_007)]
    assert scan_texts(scanner, texts) == [[], [], [], long_matches]


def test_enclosing_match_takes_precedence_over_nested_match():
    rules = [SecretRule("nested", "a[bc]{2,3}d|b")]
    texts = ["abcd ab abbbbd"]
    assert scan_texts(SecretScanner(rules), texts) == [brute_force(texts[0], rules)]


def test_dfa_is_minimal():
    assert len(automaton.searcher(["(a|b)*abb"]).moves) == 4
    dfa, equivalent_dfa = (
        automaton.build_match_dfa(pattern) for pattern in ("a+", "a(aa)*|aa(aa)*")
    )
    assert np.array_equal(
        dfa.moves[:, dfa.classes], equivalent_dfa.moves[:, equivalent_dfa.classes]
    )


@pytest.mark.parametrize("pattern", [r"(a)\1", "a(?=b)", r"\bword", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        automaton.searcher([pattern])


def test_scans_edge_case_rows_and_masks_only_secrets(spark):
    text_with_secrets = (
        f"é token = \"{EXAMPLE_SECRETS['hex']}\" and {EXAMPLE_SECRETS['access']}\n"
    )
    docs = [*corpora.make_edge_case_docs(), (1, text_with_secrets)]
    df = corpora.add_conflicting_columns(
        make_docs_df(spark, docs), "findings", "_findings"
    )
    scanned = find_secrets(df).collect()
    assert [list(map(tuple, row.findings)) for row in scanned] == [
        brute_force(t) for _, t in docs
    ]
    masked = mask_secrets(df).collect()
    assert [row[:2] for row in masked] == [
        *docs[:-1],
        (1, 'é token = "[SECRET]" and [SECRET]\n'),
    ]
    assert (
        corpora.conflicting_columns_preserved(scanned + masked)
        and masked[0]["_findings"] == "_findings"
    )


def test_query_counts_and_hashes_base_rule_findings(spark, medium_dir):
    def summarize_findings(text):
        base_findings = brute_force(text, SECRET_RULES[:3])
        all_findings = brute_force(text)
        serialized = [
            ",".join("%s:%d:%d" % f[:3] for f in findings)
            for findings in (base_findings, all_findings)
        ]
        counts = [
            sum(f[0] == rule.kind for f in base_findings) for rule in SECRET_RULES[:3]
        ]
        return (
            *counts,
            hashlib.sha256(serialized[0].encode()).hexdigest(),
            serialized[1],
        )

    expected = [
        (doc_id, *summarize_findings(text))
        for doc_id, text in corpora.read_sample_docs(medium_dir)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_spans(spark, medium_dir), expected)
