"""SentencePiece segmentation lattice with forward Viterbi and backward A* search."""

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa

from rankcast.llm import arrays

# Costs are fixed-point negative log probabilities, so sums and ties are exact.
UNITS_PER_NAT = 2**20
UNREACHABLE_COST = 2**62


class Vocabulary:
    """The bytes and cost of each piece id, with a trie over the pieces that can match text.

    ``byte_ids`` holds the ids of the 256 byte-fallback pieces, which encode characters that have no
    piece of their own.
    """

    def __init__(
        self,
        piece_bytes: list[bytes],
        scores: np.ndarray,
        matchable_ids: list[int],
        byte_ids: list[int],
    ):
        self.spellings = pa.array(piece_bytes, pa.binary())
        self.lengths = np.array(list(map(len, piece_bytes)))
        self.costs = np.rint(-scores * UNITS_PER_NAT).astype(np.int64)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.is_byte = np.isin(np.arange(len(piece_bytes)), byte_ids)
        self.bytes = [(piece_id, int(self.costs[piece_id])) for piece_id in byte_ids]
        self.pieces = {
            piece_bytes[piece_id]: (piece_id, int(self.costs[piece_id]))
            for piece_id in matchable_ids
        }
        self.longest = max(map(len, self.pieces))
        self.is_character = np.zeros(len(piece_bytes), bool)
        transitions, terminals = {}, {}
        for piece, (piece_id, _) in self.pieces.items():
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminals[node] = piece_id
            self.is_character[piece_id] = len(piece.decode()) == 1
        self.branches = pd.Index(list(transitions), np.int32)
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[list(terminals)] = list(terminals.values())

    def edges(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece match within a row, shortest first."""
        remaining = arrays.remaining_in_row(offsets)
        is_covered = np.zeros(len(data), bool)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        matches = []
        while len(starts):
            length = len(matches) + 1
            nodes = (
                self.branches.get_indexer(nodes << 8 | data[length - 1 :][starts]) + 1
            )
            piece_ids = self.piece_at[nodes]
            hits = np.flatnonzero(piece_ids >= 0)
            matches.append((starts[hits], piece_ids[hits]))
            char_starts = starts[hits[self.is_character[piece_ids[hits]]]]
            is_covered[char_starts[:, None] + np.arange(length)] = True
            active = np.flatnonzero((nodes > 0) & (remaining[starts] > length))
            starts = starts[active]
            nodes = nodes[active].astype(np.int32)
        uncovered = np.flatnonzero(~is_covered)
        matches.insert(0, (uncovered, self.byte_ids[data[uncovered]]))
        starts, piece_ids = map(np.concatenate, zip(*matches, strict=True))
        return starts, piece_ids


class Lattice:
    """The best segmentation of each word in a batch, with the forward costs for n-best search.

    The best segmentation of word ``i`` is ``ids[id_offsets[i]:id_offsets[i + 1]]``, with cost
    ``costs[i]``. ``margins[i]`` is the extra cost of the second best, or ``UNREACHABLE_COST`` if
    the word has only one segmentation.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.vocabulary = vocabulary
        self.data, self.offsets = arrays.to_byte_buffers(words)
        size = len(self.data) + 1
        starts, piece_ids = vocabulary.edges(self.data, self.offsets)
        ends = starts + vocabulary.lengths[piece_ids]
        self.needs_byte = np.zeros(size, bool)
        self.needs_byte[starts[vocabulary.is_byte[piece_ids]]] = True

        # Every path visits the cut points (positions that no piece spans), so the segments between
        # them are independent and can be solved in one vectorized pass.
        is_cut = ~arrays.span_mask(starts + 1, ends, size)
        sources = np.where(is_cut[starts], 0, starts)
        last_cut = np.maximum.accumulate(np.arange(size) * is_cut)
        local_costs = _viterbi_forward(
            sources, ends, vocabulary.costs[piece_ids], ends - last_cut[starts], size
        )
        self.forward = np.cumsum(local_costs * is_cut) + local_costs * ~is_cut
        self.costs = np.diff(self.forward[self.offsets])

        slack = local_costs[sources] + vocabulary.costs[piece_ids] - local_costs[ends]
        best_edge = np.zeros(size, np.int64)
        tight_edges = np.flatnonzero(slack == 0)
        np.maximum.at(best_edge, ends[tight_edges], tight_edges)
        slack[best_edge[ends[tight_edges]]] = UNREACHABLE_COST
        min_slack = np.full(size, UNREACHABLE_COST)
        np.minimum.at(min_slack, ends, slack)

        on_path = np.zeros(size, bool)
        positions = np.flatnonzero(is_cut)[1:]
        while len(positions):
            on_path[positions] = True
            positions = sources[best_edge[positions]]
            positions = positions[positions > 0]
        positions = np.flatnonzero(on_path)
        self.ids = piece_ids[best_edge[positions]]
        self.id_offsets = np.searchsorted(positions, self.offsets, "right")
        self.margins = np.minimum.reduceat(min_slack[positions], self.id_offsets[:-1])

    def search(self, word_ids: list[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield all segmentations of the words as (extra cost, piece ids per word), cheapest first.

        A* runs from the end of the last word to the start of the first. The forward cost at each
        position is an exact heuristic for the remaining cost, so every expansion leads to a result.
        """
        bounds = [self.offsets[word : word + 2].tolist() for word in word_ids]
        texts = [self.data[start:end].tobytes() for start, end in bounds]
        forward_costs = [
            self.forward[start : end + 1].tolist() for start, end in bounds
        ]
        pieces = self.vocabulary.pieces
        max_length = self.vocabulary.longest
        tiebreaker = count(0, -1)
        heap = [(0, next(tiebreaker), len(word_ids), 0, None)]
        while heap:
            extra_cost, _, word, end, path = heapq.heappop(heap)
            if end == 0 and word == 0:
                segmentation = [[] for _ in word_ids]
                while path:
                    word, piece_id, path = path
                    segmentation[word].append(piece_id)
                yield extra_cost, segmentation
                continue
            if end == 0:
                word, end = word - 1, len(texts[word - 1])
            text, forward = texts[word], forward_costs[word]
            candidates = [
                (pos, pieces.get(text[pos:end]))
                for pos in range(max(0, end - max_length), end)
            ]
            if self.needs_byte[bounds[word][0] + end - 1]:
                candidates.append((end - 1, self.vocabulary.bytes[text[end - 1]]))
            for start, entry in reversed(candidates):
                if entry:
                    new_cost = extra_cost + forward[start] + entry[1] - forward[end]
                    new_path = word, entry[0], path
                    heapq.heappush(
                        heap, (new_cost, next(tiebreaker), word, start, new_path)
                    )


def _viterbi_forward(
    sources: np.ndarray,
    ends: np.ndarray,
    costs: np.ndarray,
    depths: np.ndarray,
    size: int,
) -> np.ndarray:
    """Compute the minimum cost of reaching each position from the preceding cut point."""
    order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )
    min_costs = np.full(size, UNREACHABLE_COST)
    min_costs[0] = 0
    for edges in np.split(order, np.cumsum(np.bincount(depths))):
        np.minimum.at(min_costs, ends[edges], min_costs[sources[edges]] + costs[edges])
    return min_costs
