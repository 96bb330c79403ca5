"""Vectorized whitespace tokenization and word hashing for batches of texts."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rankcast.llm import arrays

CHUNK_BYTES = 2 * 2**20
_ROW_OVERHEAD_BYTES = 64


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts that are small enough to tokenize together."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return arrays.slice_by_weight(sizes + _ROW_OVERHEAD_BYTES, max_bytes)


def wrap_texts(texts: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Add a prefix and a suffix to the bytes of each text, treating null as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    return pc.binary_join_element_wise(prefix, texts, suffix, b"")


def hash_words(words: pa.Array) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(words))


class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays.

    ``data`` holds the texts' bytes, each followed by a line feed, and ``bounds`` their offsets.
    Word ``i`` is ``data[starts[i]:ends[i]]``, which equals ``distinct[ids[i]]``. ``offsets`` holds
    the index of each text's first word.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = arrays.to_byte_buffers(wrap_texts(texts, b"", b"\n"))
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.offsets = np.searchsorted(word_boundaries, self.bounds) // 2
        words = arrays.to_binary_array(
            self.data[is_word_byte], arrays.sizes_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each position to the end of its text."""
        return arrays.remaining_in_row(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_words(self.distinct)[self.ids]

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window of ``width`` words at each position, truncated at the end of its text."""
        return arrays.run_hashes(self.hashes, self.room, width)
