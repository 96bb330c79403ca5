"""Exact substring deduplication of a corpus, using one Aho-Corasick automaton per shard.

Documents are hash-partitioned into shards of a few megabytes, and three steps run on each shard:

1. *Propose.* Each window has an anchor (minimizer), the minimum hash of its shorter n-grams. Equal
   windows have equal anchors and adjacent windows usually share one, so counting anchors across
   all shards filters out most of the corpus cheaply.
2. *Confirm.* Windows with a duplicate anchor are counted across all shards by a 96-bit fingerprint.
   Each shard emits a distinct window only once, so frequent passages do not cause key skew.
3. *Locate.* Confirmed windows are chained into passages and compiled into the shard's automaton,
   which scans every document and finds all occurrences by exact word match.
"""

import math
from functools import partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankcast.llm import arrays
from rankcast.llm.frames import (
    column,
    repartition_evenly,
    apply_cogrouped,
    with_duplicate_index,
)
from rankcast.llm.words import TokenizedTexts

_CLEANED_SCHEMA = (
    "text string, n_words bigint, n_removed bigint,"
    " removed_spans array<struct<start: bigint, end: bigint>>"
)
_OCCURRENCE_SCHEMA = "shard int, place int, uses int, fingerprint bigint"

# Freeing an automaton recurses along each pattern, so longer chains are split, with overlap.
_MAX_CHAIN_LENGTH = 1024

# Windows are partitioned by anchor, which keeps the shuffle small. If an anchor has more
# occurrences than this, its windows are salted with their fingerprints to avoid skew.
_HOT_ANCHOR_THRESHOLD = 100


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shard_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are matched exactly and duplicates are detected on the original input. All occurrences are
    removed, including repeats within a document. ``text`` keeps the remaining words and their
    whitespace. Adds the columns ``n_words`` (input word count), ``n_removed`` and ``removed_spans``
    (zero-based word positions, end exclusive).

    Null texts, empty texts and texts shorter than a window are unchanged. Long texts are never
    truncated. Identical rows count as duplicates of each other and are spread across shards. IDs
    may be null or non-unique. Empty input gives empty output. Other columns pass through unless
    their name matches an added column.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    cleaned_schema = StructType.fromDDL(_CLEANED_SCHEMA)
    passthrough_columns = docs.drop(*cleaned_schema.names).columns
    total_bytes = (
        docs.select(F.sum(F.zeroifnull(F.octet_length("text")) + 64)).first()[0] or 1
    )
    num_shards = max(
        math.ceil(total_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    passthrough = F.struct(*map(column, passthrough_columns)).alias("rest")
    keyed_df = with_duplicate_index(
        docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", passthrough)
    )
    shard_id = (
        F.pmod(F.xxhash64("key", "copy"), F.lit(num_shards)).cast("int").alias("shard")
    )
    sharded_df = repartition_evenly(
        keyed_df.select(shard_id, "text", "rest"), "shard", num_shards
    )

    anchors_df = sharded_df.groupBy("shard").applyInArrow(
        lambda table: _emit_anchors(window, table), _OCCURRENCE_SCHEMA
    )
    is_hot = F.col("occurrences") > _HOT_ANCHOR_THRESHOLD
    proposed_df = repartition_evenly(
        _find_duplicate_keys(anchors_df, ["fingerprint"], is_hot), "shard", num_shards
    )
    schema = f"{_OCCURRENCE_SCHEMA}, opens boolean, route int"
    windows_df = apply_cogrouped(
        sharded_df,
        proposed_df,
        ["shard"],
        partial(_emit_candidate_windows, window),
        schema,
    )
    confirmed_df = _find_duplicate_keys(
        windows_df.repartition("route"), ["route", "fingerprint"], F.col("opens")
    )
    confirmed_df = repartition_evenly(confirmed_df, "shard", num_shards)
    schema = StructType([sharded_df.schema["rest"], *cleaned_schema])
    cleaned_df = apply_cogrouped(
        sharded_df, confirmed_df, ["shard"], partial(_deduplicate_shard, window), schema
    )
    output_columns = [
        *docs.drop(*cleaned_schema.names[1:]).columns,
        *cleaned_schema.names[1:],
    ]
    return cleaned_df.select("rest.*", *cleaned_schema.names).select(
        *map(column, output_columns)
    )


def _find_duplicate_keys(
    occurrences_df: DataFrame, key_columns: list[str], flag: Column
) -> DataFrame:
    """Return per-shard bitmaps of duplicate key positions (``places``) and their ``flags``."""
    bit = F.expr("shiftleft(1L, place % 64)")
    return (
        occurrences_df.withColumn(
            "occurrences", F.sum("uses").over(Window.partitionBy(*key_columns))
        )
        .where("occurrences > 1")
        .groupBy("shard", F.shiftright("place", 6).alias("block"))
        .agg(
            F.bit_or(bit).alias("places"),
            F.bit_or(bit * flag.cast("int")).alias("flags"),
        )
    )


def _emit_anchors(window: int, docs: pa.Table) -> pa.Table:
    """Return a shard's distinct anchors, each with its count and first window position."""
    _, words = _sort_and_tokenize(docs)
    ngram_hashes, anchors = _compute_anchors(words, window)
    positions = np.flatnonzero(words.room >= window)
    positions = positions[~pd.Index(anchors[positions]).duplicated()]
    anchor_ids = pd.Index(anchors[positions]).get_indexer(ngram_hashes)
    return _build_occurrence_table(
        docs,
        positions,
        np.bincount(anchor_ids[anchor_ids >= 0], minlength=len(positions)),
        anchors,
    )


def _emit_candidate_windows(
    window: int, docs: pa.Table, proposed: pa.Table
) -> pa.Table:
    """Return a shard's distinct windows that have a duplicate anchor, with their first positions.

    A window starts a new chain (``opens``) unless it and the preceding window only occur together
    within the shard. Any occurrence of a window therefore implies an occurrence of its whole chain.
    """
    _, words = _sort_and_tokenize(docs)
    _, anchors = _compute_anchors(words, window)
    duplicate_anchors = anchors[_unpack_bitmap(proposed, "places", len(anchors))]
    positions = np.flatnonzero(
        pd.Index(anchors).isin(duplicate_anchors) & (words.room >= window)
    )
    fingerprints = words.window_hashes(window)
    _, first_indices, window_ids, counts = np.unique_all(fingerprints[positions])

    first_positions = positions[first_indices][window_ids]
    is_consecutive = (
        (np.diff(positions) == 1)
        & (np.diff(first_positions) == 1)
        & (words.room[positions[:-1]] > window)
    )
    pair_counts = np.bincount(
        window_ids[1:][is_consecutive], minlength=len(first_indices)
    )
    is_chain_start = (pair_counts != counts) | (
        pair_counts != counts[window_ids[first_indices - 1]]
    )

    positions = positions[first_indices]
    is_hot = pd.Index(anchors[positions]).isin(
        anchors[_unpack_bitmap(proposed, "flags", len(anchors))]
    )
    partition_keys = (anchors[positions] ^ fingerprints[positions] * is_hot).astype(
        np.int32
    )
    return _build_occurrence_table(
        docs,
        positions,
        counts,
        fingerprints,
        opens=is_chain_start,
        route=partition_keys,
    )


def _deduplicate_shard(window: int, docs: pa.Table, confirmed: pa.Table) -> pa.Table:
    """Remove the passages matched by the shard's automaton from its documents."""
    docs, words = _sort_and_tokenize(docs)
    automaton = _build_automaton(words, confirmed, window)
    is_removed = np.zeros(len(words.ids), bool)
    for doc_start, doc_end in (
        pairwise(words.offsets.tolist()) if len(automaton) else ()
    ):
        matches = automaton.iter(tuple(words.ids[doc_start:doc_end].tolist()))
        ends, lengths = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        if len(ends):
            is_removed[doc_start:doc_end] = arrays.span_mask(
                ends + 1 - lengths, ends + 1, doc_end - doc_start
            )
    return pa.table(
        {"rest": docs["rest"], **_remove_spans(docs["text"], words, is_removed)}
    )


def _build_automaton(
    words: TokenizedTexts, confirmed: pa.Table, window: int
) -> ahocorasick.Automaton:
    """Build an automaton over word IDs with one pattern per chain of confirmed windows."""
    is_duplicate, is_chain_start = (
        _unpack_bitmap(confirmed, name, len(words.ids) + 1)
        for name in ("places", "flags")
    )
    is_chain_start[::_MAX_CHAIN_LENGTH] = True
    continues_chain = is_duplicate & np.roll(is_duplicate, 1) & ~is_chain_start
    starts = np.flatnonzero(is_duplicate & ~continues_chain)
    ends = np.flatnonzero(is_duplicate & ~np.roll(continues_chain, -1)) + window
    automaton = ahocorasick.Automaton(
        ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE
    )
    for start, end in zip(starts, ends, strict=True):
        automaton.add_word(tuple(words.ids[start:end].tolist()))
    automaton.make_automaton()
    return automaton


def _remove_spans(
    texts: pa.ChunkedArray, words: TokenizedTexts, is_removed: np.ndarray
) -> dict:
    """Remove the masked words from each text and return the result columns.

    A span is removed with its trailing whitespace, or its leading whitespace if it ends the text.
    """
    removed_counts = arrays.row_sums(is_removed, words.offsets)
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    spans = [[] for _ in cleaned_texts]
    for doc_index in np.flatnonzero(removed_counts):
        doc_start, doc_end = words.offsets[doc_index : doc_index + 2]
        boundaries = np.flatnonzero(
            np.diff(is_removed[doc_start:doc_end], prepend=False, append=False)
        )
        spans[doc_index] = list(map(tuple, boundaries.reshape(-1, 2).tolist()))
        segments = []
        byte_offset = words.bounds[doc_index]
        for start, end in boundaries.reshape(-1, 2) + doc_start:
            is_trailing_span = end == doc_end and start > doc_start
            segment_end = (
                words.ends[start - 1] if is_trailing_span else words.starts[start]
            )
            segments.append(words.data[byte_offset:segment_end])
            byte_offset = words.starts[end] if end < doc_end else words.ends[end - 1]
        cleaned_texts[doc_index] = b"".join(
            [*segments, words.data[byte_offset : words.bounds[doc_index + 1] - 1]]
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return {
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": removed_counts,
        "removed_spans": pa.array(spans, pa.list_(span_type)),
    }


def _sort_and_tokenize(docs: pa.Table) -> tuple[pa.Table, TokenizedTexts]:
    """Sort a shard by text and tokenize it, so positions are stable across steps and retries."""
    docs = docs.sort_by("text")
    return docs, TokenizedTexts(docs["text"].combine_chunks())


def _compute_anchors(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams a third of a window long, and each window's minimum."""
    covered_words = math.ceil(window / 3)
    ngram_hashes = words.window_hashes(covered_words)
    min_hashes = ngram_hashes.copy()
    covered_ngrams = 1
    while covered_words < window:
        step = min(covered_ngrams, window - covered_words)
        min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_words = covered_words + step
        covered_ngrams = covered_ngrams + step
    return ngram_hashes, min_hashes


def _build_occurrence_table(
    docs: pa.Table,
    positions: np.ndarray,
    counts: np.ndarray,
    hashes: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "shard": pa.repeat(docs["shard"][0], len(positions)),
            "place": positions.astype(np.int32),
            "uses": counts.astype(np.int32),
            "fingerprint": hashes[positions].view(np.int64),
            **extra_columns,
        }
    )


def _unpack_bitmap(blocks: pa.Table, column_name: str, size: int) -> np.ndarray:
    bits = np.zeros(size // 64 + 1, "<i8")
    bits[blocks["block"].to_numpy()] = blocks[column_name].to_numpy()
    return np.unpackbits(bits.view(np.uint8), count=size, bitorder="little").view(bool)
