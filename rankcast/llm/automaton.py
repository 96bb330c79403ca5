"""Compile regular expressions into one minimal deterministic finite automaton (DFA) over bytes."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely separate texts.
SEPARATOR_BYTE = 0xFF
MAX_PATTERNS = 63
MAX_STATES = 30_000

_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A DFA stored as a transition table. State 0 is the start state."""

    classes: np.ndarray
    """The equivalence class of each byte, used as its column index in ``moves``."""
    moves: np.ndarray
    accepts: np.ndarray
    """For each state, a bitmask of the patterns it accepts."""

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The data is split into short lanes that run speculatively in lockstep, each from the start
        state. The beginning of each lane is then recomputed from the previous lane's final state
        until the states converge.
        """
        transitions = self.moves.ravel()
        num_classes = self.moves.shape[1]
        symbols = self.classes[np.pad(data, (0, -len(data) % _LANE_BYTES))]
        states = np.empty((_LANE_BYTES, len(symbols) // _LANE_BYTES), transitions.dtype)
        state = 0
        for step, column in enumerate(symbols.reshape(-1, _LANE_BYTES).T.copy()):
            state = states[step] = transitions.take(state * num_classes + column)
        states = states.T.ravel()[: len(data)]
        positions = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(positions):
            corrected = transitions[
                states[positions - 1] * num_classes + symbols[positions]
            ]
            changed = corrected != states[positions]
            states[positions] = corrected
            positions = positions[changed & (positions < len(data) - 1)] + 1
        return states

    def starts(self, data: np.ndarray, last_positions: np.ndarray) -> np.ndarray:
        """Scan backwards from each of ``last_positions`` and return the sorted accepting positions.

        The data must end with ``SEPARATOR_BYTE``, which also stops a scan that wraps past index 0.
        """
        positions = last_positions
        states = np.zeros(len(last_positions), np.int32)
        match_starts = [last_positions[:0]]
        while len(positions):
            states = self.moves[states, self.classes[data[positions]]]
            match_starts.append(positions[self.accepts[states] > 0])
            positions = positions[states != self.dead] - 1
            states = states[states != self.dead]
        return np.unique(np.concatenate(match_starts))

    def longest(self, data: np.ndarray, start: int) -> int:
        """Return the end of the longest match at ``start``. Data must end in ``SEPARATOR_BYTE``."""
        state = 0
        position = start
        end = start
        dead_state = self.dead
        while (state := self.moves[state, self.classes[data[position]]]) != dead_state:
            position += 1
            end = position if self.accepts[state] else end
        return end

    @property
    def dead(self) -> int:
        return self.moves[0, self.classes[SEPARATOR_BYTE]]


def searcher(patterns: Sequence[str]) -> Automaton:
    """Build an unanchored search DFA that accepts as soon as any pattern has a complete match.

    Extending matches further would require a state for every combination of in-progress matches.
    """
    nfa = _GlushkovNfa(patterns)
    follow = nfa.until_whole()
    return _minimize(
        _determinize(nfa.bytes, follow, nfa.first, nfa.lasts, restart=nfa.first)
    )


def build_reverse_dfa(pattern: str) -> Automaton:
    """Build a DFA that scans backwards from where ``searcher`` accepts to find match starts."""
    nfa = _GlushkovNfa([pattern])
    predecessors = [0] * len(nfa.follow)
    for position, successors in enumerate(nfa.until_whole()):
        for successor in _iter_set_bits(successors):
            predecessors[successor] |= 1 << position
    return _minimize(
        _determinize(nfa.bytes, predecessors, nfa.lasts[0], [nfa.first], restart=0)
    )


def build_match_dfa(pattern: str) -> Automaton:
    """Build an anchored DFA that accepts exactly the strings matching ``pattern``."""
    nfa = _GlushkovNfa([pattern])
    return _minimize(
        _determinize(nfa.bytes, nfa.follow, nfa.first, nfa.lasts, restart=0)
    )


class _GlushkovNfa:
    """A Glushkov NFA with one position per byte set in the patterns. Position sets are bitmasks.

    Supports character classes, groups, alternation, greedy quantifiers and flags.
    """

    def __init__(self, patterns: Sequence[str]):
        if not 0 < len(patterns) <= MAX_PATTERNS:
            raise ValueError(f"an automaton takes 1 to {MAX_PATTERNS} patterns")
        self.bytes: list[bytes] = []
        self.follow: list[int] = []
        self.first, self.lasts = 0, []
        for pattern in patterns:
            parsed = _parser.parse(pattern.encode())
            nullable, first, last = self._sequence(parsed, parsed.state.flags)
            if nullable:
                raise ValueError(f"{pattern} matches the empty text")
            self.first |= first
            self.lasts.append(last)

    def until_whole(self) -> list[int]:
        """Return the follow sets, with transitions out of accepting positions removed."""
        accepting = sum(self.lasts)
        return [
            0 if accepting >> position & 1 else successors
            for position, successors in enumerate(self.follow)
        ]

    def _sequence(self, items: Sequence, flags: int) -> tuple[bool, int, int]:
        """Add a concatenation of parsed items and return its ``(nullable, first, last)``."""
        nullable, first, last = True, 0, 0
        for item in items:
            item_nullable, item_first, item_last = self._item(*item, flags)
            self._connect(last, item_first)
            first |= item_first if nullable else 0
            last = item_last | (last if item_nullable else 0)
            nullable &= item_nullable
        return nullable, first, last

    def _item(
        self, opcode: object, operand: Sequence, flags: int
    ) -> tuple[bool, int, int]:
        match str(opcode):
            case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY":
                subpattern = _parser.SubPattern(_parser.State(), [(opcode, operand)])
                compiled = _compiler.compile(subpattern, flags | re.ASCII)
                self.bytes.append(
                    b"".join(compiled.findall(bytes(range(SEPARATOR_BYTE))))
                )
                position_bit = 1 << len(self.follow)
                self.follow.append(0)
                return False, position_bit, position_bit
            case "SUBPATTERN":
                _, add_flags, del_flags, items = operand
                return self._sequence(items, (flags | add_flags) & ~del_flags)
            case "BRANCH":
                branches = [self._sequence(items, flags) for items in operand[1]]
                nullables, firsts, lasts = zip(*branches, strict=True)
                return any(nullables), sum(firsts), sum(lasts)
            case "MAX_REPEAT":
                return self._repeat(*operand, flags)
        raise ValueError(f"a finite automaton can't express {opcode}")

    def _repeat(
        self, min_count: int, max_count: int, items: Sequence, flags: int
    ) -> tuple[bool, int, int]:
        is_unbounded = max_count == _parser.MAXREPEAT
        if min_count == 0 and (max_count == 1 or is_unbounded):
            _, first, last = self._sequence(items, flags)
            self._connect(last, first if is_unbounded else 0)
            return True, first, last
        optional_item = _parser.MAX_REPEAT, (0, max_count if is_unbounded else 1, items)
        optional_tail = [optional_item] * (1 if is_unbounded else max_count - min_count)
        return self._sequence([*items] * min_count + optional_tail, flags)

    def _connect(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follow[position] |= targets


def _determinize(
    byte_sets: list[bytes],
    follow: list[int],
    first: int,
    lasts: list[int],
    restart: int,
) -> Automaton:
    """Build a DFA by subset construction. Each state is ``(next positions, matched patterns)``."""
    byte_masks = [0] * 256
    for position, byte_set in enumerate(byte_sets):
        for byte in byte_set:
            byte_masks[byte] |= 1 << position
    class_masks = list(dict.fromkeys(byte_masks))
    states = [(first, 0)]
    transitions = []
    target_ids = {}
    state_ids = {states[0]: 0}
    for candidates, _ in states:
        for active in {
            candidates & class_mask for class_mask in class_masks
        } - target_ids.keys():
            successors = restart
            for position in _iter_set_bits(active):
                successors |= follow[position]
            state = successors, sum(
                bool(active & last) << k for k, last in enumerate(lasts)
            )
            target_ids[active] = state_ids.setdefault(state, len(states))
            if len(state_ids) > len(states):
                states.append(state)
        if len(states) > MAX_STATES:
            raise ValueError(
                "the patterns need too many states; check lengths after matching"
            )
        transitions.append(
            [target_ids[candidates & class_mask] for class_mask in class_masks]
        )
    classes = np.array(
        [class_masks.index(byte_mask) for byte_mask in byte_masks], np.uint8
    )
    return Automaton(
        classes, np.array(transitions), np.array([matched for _, matched in states])
    )


def _minimize(dfa: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm, splitting groups until their states are equivalent."""
    groups, num_groups = dfa.accepts, 0
    while True:
        signatures = np.column_stack([groups, groups[dfa.moves]])
        _, first_indices, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_indices) == num_groups:
            break
        num_groups = len(first_indices)
    representatives = np.sort(first_indices)
    state_ids = np.searchsorted(representatives, first_indices[groups]).astype(np.int32)
    return Automaton(
        dfa.classes, state_ids[dfa.moves[representatives]], dfa.accepts[representatives]
    )


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1
