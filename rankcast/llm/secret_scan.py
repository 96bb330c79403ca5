"""Detect and mask credentials by matching all rules in a single pass of one DFA.

The combined DFA detects every match of every rule. Per-rule DFAs run only around those hits,
scanning backward for the match start and forward for its end, so the cost of scanning a text
without secrets is independent of the number of rules.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm import arrays, automaton
from rankcast.llm.frames import chunked_text_udf
from rankcast.llm.words import wrap_texts

_SPAN_FIELDS = "start", "end", "secret_start", "secret_end"
_FINDING_TYPE = pa.struct(
    {"kind": pa.string()} | dict.fromkeys(_SPAN_FIELDS, pa.int32())
)
_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, secret_start: int, secret_end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex over UTF-8 bytes. The secret is its ``secret`` group, or else the whole match.

    Matches are leftmost-longest and non-overlapping. Matches whose secret is shorter than
    ``min_length`` bytes are then dropped.
    """

    kind: str
    pattern: str
    min_length: int = 0


# Assignments to credential-like names, then publicly documented formats of common keys and tokens.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("github", r"(?:gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    SecretRule("bearer", r"Bearer +(?P<secret>[A-Za-z0-9+/_.~=-]+)", 24),
    SecretRule(
        "url_password", r"://[A-Za-z0-9_.%-]+:(?P<secret>[A-Za-z0-9_.%!$&*+=~-]+)@", 3
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\r\n]+-----END [A-Z ]+-----)?",
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Add a ``findings`` column with the ``kind``, match span and secret span of each match.

    Spans are zero-based, end-exclusive code point offsets. Findings are sorted by start, then by
    rule order. Findings from different rules may overlap.

    Null and empty texts have no findings. Long texts are not truncated. Rows are scanned
    independently, so duplicate rows get the same result and empty input returns no rows. Other
    columns pass through; an existing ``findings`` column is overwritten.
    """
    return docs.withColumn(
        "findings",
        chunked_text_udf(SecretScanner(rules).scan, _FINDINGS_SCHEMA)("text"),
    )


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping secrets into one.

    All rows are retained. Other columns and texts without findings, including nulls, are unchanged.
    """
    masked = chunked_text_udf(
        partial(SecretScanner(rules).mask, mask.encode()), "binary"
    )("text")
    return docs.withColumn("text", F.coalesce(masked.cast("string"), "text"))


class SecretScanner:
    """Rules compiled to DFAs once on the driver and serialized to tasks as arrays."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.searcher = automaton.searcher([rule.pattern for rule in rules])
        self.reversers = [automaton.build_reverse_dfa(rule.pattern) for rule in rules]
        self.matchers = [automaton.build_match_dfa(rule.pattern) for rule in rules]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of findings for each text."""
        data, text_offsets, matches = self._find(texts)
        spans = np.delete(matches, 1, axis=1)
        match_offsets = np.searchsorted(matches[:, 0], text_offsets)
        continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
        spans -= np.searchsorted(continuation_positions, spans)
        spans -= (text_offsets - np.searchsorted(continuation_positions, text_offsets))[
            arrays.offsets_to_row_indices(match_offsets), None
        ]
        kinds = pa.array([rule.kind for rule in self.rules]).take(matches[:, 1])
        findings = pa.StructArray.from_arrays(
            [kinds, *spans.T.astype(np.int32)], type=_FINDING_TYPE
        )
        return pa.ListArray.from_arrays(match_offsets, findings)

    def mask(self, mask: bytes, texts: pa.Array) -> pa.Array:
        """Return each text with its secrets masked, or null if it contains none."""
        data, text_offsets, matches = self._find(texts)
        match_offsets = np.searchsorted(matches[:, 0], text_offsets)
        masked = [None] * len(texts)
        for row in np.flatnonzero(np.diff(match_offsets)):
            segments, position = [], text_offsets[row]
            for start, end in sorted(
                matches[match_offsets[row] : match_offsets[row + 1], 3:].tolist()
            ):
                if start >= position:
                    segments.append(data[position:start])
                position = max(position, end)
            masked[row] = mask.join(
                [*segments, data[position : text_offsets[row + 1] - 1]]
            )
        return pa.array(masked, pa.binary())

    def _find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text bytes, offsets and (start, rule, end, secret start, secret end) matches."""
        data, text_offsets = arrays.to_byte_buffers(
            wrap_texts(texts, b"", bytes([automaton.SEPARATOR_BYTE]))
        )
        states = self.searcher.run(data)
        hits = np.flatnonzero((self.searcher.accepts > 0)[states])
        rule_bitmasks = self.searcher.accepts[states[hits]]
        matches = sorted(
            (span[0], rule_index, *span[1:])
            for rule_index in range(len(self.rules))
            for span in self._matches(
                rule_index, data, hits[rule_bitmasks >> rule_index & 1 > 0]
            )
        )
        return data, text_offsets, np.array(matches, np.int64).reshape(-1, 5)

    def _matches(
        self, rule_index: int, data: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the match and secret byte spans for one rule, given the combined DFA's hits."""
        rule, end = self.rules[rule_index], 0
        pattern = re.compile(rule.pattern.encode())
        for start in self.reversers[rule_index].starts(data, hits).tolist():
            if start >= end:
                end = self.matchers[rule_index].longest(data, start)
                secret_span = start, end
                if "secret" in pattern.groupindex:
                    secret_span = pattern.fullmatch(data, start, end).span("secret")
                if secret_span[1] - secret_span[0] >= max(1, rule.min_length):
                    yield start, end, *secret_span
