"""A Bloom filter that lets tasks skip keys that are definitely absent from a table."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_SLOTS = 2**22
_KEYS_PER_SLOT = 4
_BIT_SHIFTS = 0, 6, 12
_SLOT_SHIFT = 32


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over a table's keys, with no false negatives.

    Its size is capped, so the false positive rate rises for very large tables.
    """

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "KeyFilter":
        """Build the filter from a materialized table whose ``key`` column is a 64-bit hash."""
        num_slots = min(1 << (df.count() // _KEYS_PER_SLOT).bit_length(), _MAX_SLOTS)
        bitmask = F.expr(
            " | ".join(f"shiftleft(1L, int((key >> {n}) & 63))" for n in _BIT_SHIFTS)
        )
        slot = F.shiftright("key", _SLOT_SHIFT).bitwiseAND(num_slots - 1).alias("slot")
        slot_masks = df.groupBy(slot).agg(F.bit_or(bitmask).alias("bits")).toArrow()
        slots = np.zeros(num_slots, np.int64)
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        slots = self.slots[(keys >> _SLOT_SHIFT) & (len(self.slots) - 1)]
        might_contain = 1
        for shift in _BIT_SHIFTS:
            might_contain = might_contain & (slots >> ((keys >> shift) & 63))
        return might_contain.astype(bool)
