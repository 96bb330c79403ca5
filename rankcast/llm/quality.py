"""Quality filtering: per-host boilerplate line removal and per-document text metrics."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions.joins import ROW_OVERHEAD_BYTES
from rankcast.llm import arrays, frames
from rankcast.llm.frames import with_join_hint
from rankcast.llm.words import TokenizedTexts
from rankcast.sources.scratch import stage_as_parquet

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    max_documents: int = 10
    """Remove lines that appear in more than this many documents of one host."""
    max_host_share: float = 0.3
    """Also remove lines that appear in over this fraction of a host's documents (minimum three)."""
    min_words: int = 10
    """Minimum word count per document, both before and after boilerplate removal."""
    max_removed_percent: int = 50
    """Reject documents that lose more than this percentage of their words as boilerplate."""
    repeat_window: int = 5
    max_repeat_percent: int = 20
    """Reject documents with more than this percentage of their words in repeated n-grams."""


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add quality metrics and a ``kept`` flag.

    Line comparison ignores case, whitespace and numeric values. Identical texts count as one
    document, so duplicates don't cause a text to be emptied. Lines without words are retained.

    Metrics are computed on the input text: ``n_words``; ``word_chars``, the code points in those
    words; ``n_symbols``; ``n_dup_lines``, the lines with words that duplicate an earlier line; and
    ``n_repeat_words``, the words in n-grams that repeat within the text. ``base_failed`` flags
    texts that are too short or too repetitive. ``n_removed_lines`` and ``n_removed_words`` count
    the removed boilerplate. A document is kept unless it fails the base checks or loses too much
    text; values exactly at a threshold pass.

    Null and empty texts are unchanged, get zero metrics and fail. Long texts are not truncated.
    A null host is treated as its own group. Duplicate rows get the same result. Empty input returns
    no rows. Other columns pass through unless their names collide with an added column.
    """
    doc_key = F.struct(
        F.xxhash64(frames.column(host), "text").alias("a"), F.hash("text").alias("b")
    )
    host_key = F.xxhash64(frames.column(host))
    boilerplate = _find_boilerplate_lines(
        docs.select(host_key.alias("host"), doc_key.alias("key"), "text"), rules
    )
    metrics_udf = frames.chunked_text_udf(
        partial(_compute_metrics, rules.repeat_window), _METRICS_SCHEMA
    )
    lookup_col = frames.unique_column_name(docs, "_shared")
    enriched = frames.with_lookup_struct(
        frames.with_struct_fields(docs, metrics_udf("text")),
        doc_key,
        boilerplate,
        lookup_col,
    )

    line_numbers = F.col(lookup_col)["numbers"]
    n_words = F.col("n_words")
    n_removed_words = F.zeroifnull(F.col(lookup_col)["words"])
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_much_removed = (n_words - n_removed_words < rules.min_words) | (
        100 * n_removed_words > rules.max_removed_percent * n_words
    )
    output_columns = {
        "text": F.when(line_numbers.isNull(), F.col("text")).otherwise(
            _remove_lines(line_numbers)
        ),
        "base_failed": base_failed,
        "n_removed_lines": F.zeroifnull(F.array_size(line_numbers)).cast("long"),
        "n_removed_words": n_removed_words,
        "kept": ~base_failed & ~too_much_removed,
    }
    return enriched.withColumns(output_columns).drop(lookup_col)


def _find_boilerplate_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line ``numbers`` and total ``words`` per affected (host, text) key."""
    normalized_line = frames.normalize_whitespace(
        F.regexp_replace(F.lower("line"), "[0-9]+", "0")
    )
    lines = (
        docs.select(
            "host", "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .where(F.col("line").rlike(frames.WORD_PATTERN))
        .withColumn("hash", F.xxhash64(normalized_line))
    )
    line_doc_counts = lines.groupBy("host", "hash").agg(
        F.count_distinct("key.a").alias("documents")
    )
    host_doc_counts = docs.groupBy("host").agg(
        F.count_distinct("key.a").alias("host_documents")
    )
    share_threshold = F.greatest(
        F.lit(2), rules.max_host_share * F.col("host_documents")
    )
    frequent_lines = (
        line_doc_counts.where(F.col("documents") > min(2, rules.max_documents))
        .join(with_join_hint(stage_as_parquet(host_doc_counts, "hosts")), "host")
        .where(
            F.col("documents") > F.least(F.lit(rules.max_documents), share_threshold)
        )
    )
    frequent_lines = with_join_hint(
        stage_as_parquet(frequent_lines.select("host", "hash"), "frequent-lines")
    )
    word_count = frames.word_count("line").alias("words")
    boilerplate = (
        lines.select("host", "hash", "key", "number", word_count)
        .join(frequent_lines, ["host", "hash"], "semi")
        .select("key", "number", "words")
        .distinct()
        .groupBy("key")
        .agg(F.collect_list("number").alias("numbers"), F.sum("words").alias("words"))
    )
    return with_join_hint(
        stage_as_parquet(boilerplate, "shared-lines"),
        2 * ROW_OVERHEAD_BYTES + 4 * F.size("numbers"),
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # Wrap the lines in a single-element array so the split is evaluated once, not once per line.
    return F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]


def _compute_metrics(window: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    word_lengths = pc.utf8_length(words.distinct.view(pa.string())).to_numpy()
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS))[words.data]
    )

    line_starts = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    line_offsets = np.searchsorted(line_starts, words.bounds)
    line_ids = (
        arrays.to_binary_array(words.data, line_starts)
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_dup_line = pd.Index(
        arrays.offsets_to_row_indices(line_offsets) << 32 | line_ids
    ).duplicated()
    is_dup_line &= np.diff(np.searchsorted(words.starts, line_starts)) > 0

    ngram_starts = np.flatnonzero(words.room >= window)
    ngram_hashes = arrays.combine_hashes(
        words.window_hashes(window),
        arrays.offsets_to_row_indices(words.offsets).view("u8"),
    )
    ngram_starts = ngram_starts[
        pd.Index(ngram_hashes[ngram_starts]).duplicated(keep=False)
    ]
    in_repeated_ngram = arrays.span_mask(
        ngram_starts, ngram_starts + window, len(words.ids)
    )
    return arrays.to_struct_array(
        n_words=words.counts,
        word_chars=arrays.row_sums(word_lengths[words.ids], words.offsets),
        n_symbols=np.diff(np.searchsorted(symbol_positions, words.bounds)),
        n_dup_lines=arrays.row_sums(is_dup_line, line_offsets),
        n_repeat_words=arrays.row_sums(in_repeated_ngram, words.offsets),
    )
