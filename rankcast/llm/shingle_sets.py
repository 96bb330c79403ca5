"""Hashed word shingle sets, with exact overlap counts and signatures for similarity joins."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rankcast.llm import arrays
from rankcast.llm.words import TokenizedTexts

_MIN_PARTS = 16
_SIGNATURE_FRACTION = 0.625
_MAX_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class Sets:
    """A ragged array in which each row is a set of distinct 64-bit hashes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_size: int) -> "Sets":
        """Hash each text's distinct shingles of ``shingle_size`` words, ignoring ASCII case.

        A text with fewer words yields a single shingle, or none if it has no words.
        """
        words = TokenizedTexts(pc.ascii_lower(texts))
        sizes = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        values = words.window_hashes(shingle_size)[
            arrays.concat_ranges(words.offsets[:-1], sizes)
        ]
        offsets = arrays.sizes_to_offsets(sizes)
        for row in np.split(values, offsets[1:-1]):
            row.sort()
        is_first = values != np.roll(values, 1)
        is_first[offsets[:-1][sizes > 0]] = True
        return cls(
            values[is_first],
            arrays.sizes_to_offsets(arrays.row_sums(is_first, offsets)),
        )

    @classmethod
    def from_arrow(cls, packed: pa.ChunkedArray) -> "Sets":
        data, offsets = arrays.to_byte_buffers(packed.combine_chunks())
        return cls(data.view(np.uint64), offsets // 8)

    def to_arrow(self) -> pa.Array:
        return arrays.to_binary_array(self.values.view(np.uint8), self.offsets * 8)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def take(self, rows: np.ndarray) -> "Sets":
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        return Sets(
            self.values[arrays.concat_ranges(starts, sizes)],
            arrays.sizes_to_offsets(sizes),
        )

    def consensus(self) -> "Sets":
        """Return a single set of the shingles that appear in more than half of these sets."""
        values, counts = np.unique_counts(self.values)
        values = values[2 * counts > len(self)]
        return Sets(values, np.array([0, len(values)]))


def overlaps(left: Sets, right: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact intersection and union sizes for every pair of left and right sets.

    Shingles shared by many pairs are counted by matrix multiplication, the rest by enumerating pairs.
    """
    codes, uniques = pd.factorize(np.concatenate([left.values, right.values]))
    sides = [
        (arrays.offsets_to_row_indices(left.offsets), codes[: len(left.values)]),
        (arrays.offsets_to_row_indices(right.offsets), codes[len(left.values) :]),
    ]
    left_counts, right_counts = (
        np.bincount(side_codes, minlength=len(uniques)) for _, side_codes in sides
    )
    shape = len(left), len(right)
    is_common = 256 * left_counts * right_counts > len(left) * len(right)
    intersection = _count_overlaps_by_matmul(sides, is_common, shape)
    if (is_rare := ~is_common & (left_counts * right_counts > 0)).any():
        intersection += _count_overlaps_by_pairs(sides, right_counts * is_rare, shape)
    return intersection, left.sizes[:, None] + right.sizes - intersection


def jaccard_distances(left: Sets, right: Sets) -> np.ndarray:
    """Return pairwise Jaccard distances, which satisfy the triangle inequality."""
    intersection, union = overlaps(left, right)
    return 1 - intersection / union


def compute_signatures(
    sets: Sets, threshold: Fraction, common_shingles: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and signatures such that sets with similarity >= ``threshold`` share one.

    Each set's shingles are hash-partitioned into parts. Two sets that differ in ``d`` shingles
    differ in at most ``d`` parts, so under any fixed ordering their prefixes of ``d + 1`` parts have
    a part in common (prefix filtering). Parts with the most shingles outside ``common_shingles``
    sort first, as unrelated texts are least likely to share them. The smaller set in a pair
    determines the part count, so each set emits signatures for every part count that a smaller
    matching set could use.
    """
    diff_ratio = threshold.denominator - threshold.numerator
    overlap_ratio = threshold.numerator

    def get_part_counts(sizes: np.ndarray) -> np.ndarray:
        lower_bound = np.maximum(
            (sizes * diff_ratio // overlap_ratio + 1) / _SIGNATURE_FRACTION, _MIN_PARTS
        )
        return 2 ** np.ceil(np.log2(lower_bound)).astype(np.int64)

    part_counts = get_part_counts(sets.sizes)
    min_part_counts = get_part_counts(
        sets.sizes * overlap_ratio // threshold.denominator
    )
    signatures = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    while len(
        rows := np.flatnonzero((part_counts >= min_part_counts) & (sets.sizes > 0))
    ):
        prefix_lengths = np.minimum(
            sets.sizes * diff_ratio // overlap_ratio + 1,
            part_counts * _SIGNATURE_FRACTION,
        ).astype(int)
        hashes = _hash_prefix_parts(
            sets.take(rows), part_counts[rows], prefix_lengths[rows], common_shingles
        )
        signatures.append((np.repeat(rows, prefix_lengths[rows]), hashes))
        part_counts //= 2
    rows, hashes = map(np.concatenate, zip(*signatures, strict=True))
    return rows, hashes


def _hash_prefix_parts(
    sets: Sets,
    part_counts: np.ndarray,
    prefix_lengths: np.ndarray,
    common_shingles: pd.Index,
) -> np.ndarray:
    offsets = arrays.sizes_to_offsets(part_counts)
    rows = arrays.offsets_to_row_indices(sets.offsets)
    part_indices = offsets[rows] + (
        (sets.values >> np.uint64(32)).view(np.int64) & (part_counts[rows] - 1)
    )
    part_hashes = np.zeros(offsets[-1], np.uint64)
    np.add.at(part_hashes, part_indices, sets.values)
    shingle_weights = np.where(common_shingles.get_indexer(sets.values) < 0, 256, 1)
    part_weights = np.minimum(
        np.bincount(part_indices, shingle_weights, offsets[-1]), 2**16 - 1
    ).astype(np.int64)
    order = np.argsort(
        arrays.offsets_to_row_indices(offsets) * 2**16 - part_weights, kind="stable"
    )
    prefix_indices = order[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
    part_ids = prefix_indices + np.repeat(part_counts - offsets[:-1], prefix_lengths)
    return arrays.combine_hashes(part_hashes[prefix_indices], part_ids.view(np.uint64))


def _count_overlaps_by_matmul(
    sides: list, is_selected: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    n_selected = int(is_selected.sum())
    block_size = max(1, _MAX_MATRIX_CELLS // max(shape))
    code_to_column = np.where(is_selected, np.cumsum(is_selected) - 1, -1)
    intersection = np.zeros(shape, np.int64)
    for start in range(0, n_selected, block_size):
        left, right = (
            np.zeros((n_rows, min(block_size, n_selected - start)), np.float32)
            for n_rows in shape
        )
        for matrix, (rows, codes) in zip((left, right), sides, strict=True):
            columns = code_to_column[codes] - start
            in_block = (columns >= 0) & (columns < block_size)
            matrix[rows[in_block], columns[in_block]] = 1
        intersection += (left @ right.T).astype(np.int64)
    return intersection


def _count_overlaps_by_pairs(
    sides: list, right_counts: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    (left_rows, left_codes), (right_rows, right_codes) = (
        (rows[right_counts[side_codes] > 0], side_codes[right_counts[side_codes] > 0])
        for rows, side_codes in sides
    )
    right_rows = right_rows[np.argsort(right_codes)]
    right_offsets = arrays.sizes_to_offsets(right_counts)
    intersection = np.zeros(shape[0] * shape[1], np.int64)
    for chunk in arrays.slice_by_weight(right_counts[left_codes], _MAX_MATRIX_CELLS):
        codes = left_codes[chunk]
        flat_indices = np.repeat(left_rows[chunk] * shape[1], right_counts[codes])
        flat_indices += right_rows[
            arrays.concat_ranges(right_offsets[codes], right_counts[codes])
        ]
        intersection += np.bincount(flat_indices, minlength=len(intersection))
    return intersection.reshape(shape)
