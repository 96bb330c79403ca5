"""SentencePiece n-best encoding and decoding.

Pieces never cross word boundaries, so a task builds one lattice per distinct word in a chunk.
Across a text's n best segmentations, only the n - 1 words with the smallest cost margin between
their two best segmentations can differ from the best, so the search covers only their lattices.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.llm import arrays
from rankcast.llm.frames import chunked_text_udf, with_struct_fields
from rankcast.llm.lattice import UNREACHABLE_COST, UNITS_PER_NAT, Lattice, Vocabulary
from rankcast.llm.words import CHUNK_BYTES, chunks

_SEGMENTATION_SCHEMA = (
    "ids array<int>, score double, round_trip boolean, alternatives array<struct<score: double,"
    " edits: array<struct<start: int, length: int, ids: array<int>>>>>"
)
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_BYTE_PENALTY = 10.0


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, defaulting to the one in ``TOKENIZER_DIR``.

    Unigram scores are log probabilities and are used unchanged. BPE models store only integer merge
    ranks, so their piece probabilities are derived from rank using Zipf's law.
    """
    model_file = model_file or default_model_file()
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(len(model))
    special_checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    normal_ids = [
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    ]
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    piece_bytes = {
        piece_id: model.id_to_piece(piece_id).replace("▁", " ").encode()
        for piece_id in normal_ids
    }
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{model_file} has no byte fallback")
    if any(b" " in piece.lstrip(b" ") for piece in piece_bytes.values()):
        raise ValueError(f"{model_file} has pieces that span words")
    piece_bytes |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}

    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if (scores == np.rint(scores)).all():
        zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
        scores[normal_ids] = np.log(zipf_weights / zipf_weights.sum())
    scores[byte_ids] = scores[normal_ids].min() - _BYTE_PENALTY
    return Vocabulary(
        [piece_bytes.get(piece_id, b"") for piece_id in ids],
        scores,
        normal_ids,
        byte_ids,
    )


def segment(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Add the ``ids`` and ``score`` of each text's best segmentation, plus its ``alternatives``.

    Scores are natural log probabilities. ``alternatives`` holds up to ``n_best - 1`` next-best
    segmentations, best first. Each is stored as edits to ``ids``; use ``apply_edits`` to expand it.
    Texts are prefixed with a space and are not normalized, so ``decode`` returns the exact input.
    The same pass decodes each text's ids and records in ``round_trip`` whether they match it.

    Null texts produce nulls; empty texts produce no ids and a score of 0. Long texts are not
    truncated. Ties are broken in favour of the longer last piece. Rows are encoded independently,
    so duplicate rows get the same result and empty input returns no rows. Existing columns with the
    same names as the added ones are overwritten.
    """
    if n_best < 1:
        raise ValueError("at least one segmentation must be asked for")
    return with_struct_fields(
        docs,
        chunked_text_udf(
            partial(_segment_chunk, vocabulary, n_best), _SEGMENTATION_SCHEMA
        )("text"),
    )


def count_pieces(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the number of pieces in a text's best segmentation, or 0 for null.

    Counting doesn't need to retain lattices, so words are deduplicated across several chunks and
    segmented once.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        split_chunks = [
            _split_with_leading_spaces(texts[chunk]) for chunk in chunks(texts)
        ]
        batch_words = pa.concat_arrays(
            [distinct_words for distinct_words, *_ in split_chunks]
        ).dictionary_encode()
        piece_counts = np.zeros(len(batch_words.dictionary), np.int32)
        for word_slice in chunks(batch_words.dictionary):
            piece_counts[word_slice] = np.diff(
                Lattice(vocabulary, batch_words.dictionary[word_slice]).id_offsets
            )
        piece_counts = piece_counts[batch_words.indices.to_numpy()]
        totals = []
        for distinct_words, word_ids, offsets in split_chunks:
            totals.append(arrays.row_sums(piece_counts[word_ids], offsets))
            piece_counts = piece_counts[len(distinct_words) :]
        return pa.array(np.concatenate(totals))

    return chunked_text_udf(count_batch, "bigint", 8 * CHUNK_BYTES)(text)


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative's ids by applying its edits to the best segmentation's ids."""

    def splice(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["start"] + edit["length"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(edits), ids, splice)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode ids to text, skipping control, unknown and null ids. A null array returns null."""
    piece_bytes = vocabulary.spellings

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            for chunk in arrays.slice_by_weight(lengths, CHUNK_BYTES):
                yield _decode(piece_bytes, id_lists[chunk])

    text = F.make_valid_utf8(F.arrow_udf(decode_batches, "binary")(ids).cast("string"))
    return F.when(F.isnotnull(ids), text)


def _decode(piece_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = pa.array(ids, mask=(ids < 0) | (ids >= len(piece_bytes)))
    data, offsets = arrays.to_byte_buffers(piece_bytes.take(ids))
    offsets = offsets[
        arrays.sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    leading_spaces = text_starts[data[text_starts] == 0x20]
    return arrays.to_binary_array(
        np.delete(data, leading_spaces),
        offsets - np.searchsorted(leading_spaces, offsets),
    )


def _split_with_leading_spaces(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words (with leading spaces), the word ids and the per-text offsets."""
    data, text_offsets = arrays.to_byte_buffers(texts)
    is_nonempty = np.diff(text_offsets) > 0
    data = np.insert(data, text_offsets[:-1][is_nonempty], 0x20)
    text_offsets = text_offsets + arrays.sizes_to_offsets(is_nonempty)
    is_word_start = data == 0x20
    is_word_start[1:] &= data[:-1] != 0x20
    is_word_start[text_offsets[:-1][is_nonempty]] = True
    word_starts = np.flatnonzero(is_word_start)
    words = arrays.to_binary_array(
        data, np.append(word_starts, len(data))
    ).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_starts, text_offsets),
    )


def _segment_chunk(vocabulary: Vocabulary, n_best: int, texts: pa.Array) -> pa.Array:
    distinct_words, word_ids, offsets = _split_with_leading_spaces(texts)
    lattice = Lattice(vocabulary, distinct_words)
    piece_counts = np.diff(lattice.id_offsets)[word_ids]
    ids = lattice.ids[arrays.concat_ranges(lattice.id_offsets[word_ids], piece_counts)]
    id_offsets = arrays.sizes_to_offsets(piece_counts)
    margins = lattice.margins[word_ids]
    costs = arrays.row_sums(lattice.costs[word_ids], offsets)

    alternatives = []
    for cost, (start, end) in zip(
        costs.tolist(), pairwise(offsets.tolist()), strict=True
    ):
        candidates = start + _smallest_margin_indices(margins[start:end], n_best - 1)
        edit_starts = (id_offsets[candidates] - id_offsets[start]).tolist()
        (_, best_path), *other_paths = islice(
            lattice.search(word_ids[candidates].tolist()), n_best
        )
        alternatives.append(
            [
                (
                    -(cost + extra_cost) / UNITS_PER_NAT,
                    _compute_edits(edit_starts, best_path, path),
                )
                for extra_cost, path in other_paths
            ]
        )
    encoded = pa.ListArray.from_arrays(id_offsets[offsets], ids)
    fields = {
        "ids": encoded,
        "score": pa.array(-costs / UNITS_PER_NAT),
        "round_trip": pc.equal(
            _decode(vocabulary.spellings, encoded), texts.cast(pa.binary())
        ),
        "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
    }
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=texts.is_null()
    )


def _smallest_margin_indices(margins: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest margins in text order; earlier indices win ties."""
    threshold = np.partition(margins, k)[k] if len(margins) > k else UNREACHABLE_COST
    indices = np.flatnonzero(margins <= threshold)
    return np.sort(indices[np.argsort(margins[indices], kind="stable")[:k]])


def _compute_edits(
    starts: list[int], best: list[list[int]], alternative: list[list[int]]
) -> list[tuple]:
    aligned = zip(starts, best, alternative, strict=True)
    return [(start, len(old), new) for start, old, new in aligned if old != new]
