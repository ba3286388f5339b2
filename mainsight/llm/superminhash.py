"""Vectorized word shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from mainsight.llm.tasks import Words, mix64

MAX_SLOTS = 256
EMPTY_SLOT = np.iinfo(np.uint64).max

_FRACTION_BITS = np.uint64(32)
# 2 ** 64 divided by the golden ratio. The increment is odd, so it has full period over the 64-bit integers.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ShingleSets:
    """Sorted 64-bit hashes of each text's distinct shingles. Set `i` is `elements[offsets[i]:offsets[i + 1]]`."""

    elements: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of `shingle_size` words. Shorter texts yield one, or none if without words."""
        words = Words.of(texts)
        # Zero-pad after each text so that shingles do not cross text boundaries.
        padding = shingle_size - 1
        padded = np.zeros(len(words.codes) + (len(texts) + 1) * padding, np.uint64)
        padded[np.arange(len(words.codes)) + words.owners * padding] = words.hashes()
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(shingle_size):
            shingles = mix64(shingles + padded[offset : offset + len(shingles)])

        n_words = np.bincount(words.owners, minlength=len(texts))
        starts = np.cumsum(n_words + padding) - (n_words + padding)
        ends = starts + np.maximum(n_words - padding, n_words > 0)
        sets = [
            _sorted_unique(shingles[start:end].view(np.int64))
            for start, end in zip(starts, ends, strict=True)
        ]
        return cls(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        return [
            self.elements[start:end] for start, end in pairwise(self.offsets.tolist())
        ]


def draw_shuffle_step(
    elements: np.ndarray, rank: int, n_slots: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw each element's swap index and its `rank + fraction` value for one Fisher-Yates shuffle step."""
    bits = mix64(
        elements.view(np.uint64)
        + np.uint64((seed * MAX_SLOTS + rank + 1) * _SPLITMIX_INCREMENT % 2**64)
    )
    swap_indices = rank + (
        (bits >> _FRACTION_BITS) * np.uint64(n_slots - rank) >> _FRACTION_BITS
    ).view(np.int64)
    return swap_indices, np.uint64(rank) << _FRACTION_BITS | bits & np.uint64(2**32 - 1)


def compute_signatures(sets: ShingleSets, n_slots: int, seed: int) -> np.ndarray:
    """Return one signature of `n_slots` minima per set. Slots match with probability equal to the Jaccard index.

    Each element generates its own permutation of the slots and assigns `rank + fraction` to the slot at each rank.
    An element has only one small value, so it is rarely the minimum of several slots, which gives lower variance than
    independent hashes. Each shuffle step is vectorized over all elements, and a set terminates early once its slots
    are filled, since higher ranks cannot lower a minimum. Large sets terminate after the first step.
    """
    signatures = np.full((len(sets.sizes), n_slots), EMPTY_SLOT)
    elements, set_ids = sets.elements, np.repeat(np.arange(len(sets.sizes)), sets.sizes)

    def update_signatures(
        set_ids: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slots, values)
        return (signatures.max(axis=1) == EMPTY_SLOT)[set_ids]

    swap_indices, values = draw_shuffle_step(elements, 0, n_slots, seed)
    is_active = update_signatures(set_ids, swap_indices, values)
    elements, set_ids, swap_indices = (
        elements[is_active],
        set_ids[is_active],
        swap_indices[is_active],
    )
    permutations = np.tile(np.arange(n_slots, dtype=np.uint8), len(elements))
    offsets = np.arange(len(elements)) * n_slots
    permutations[offsets + swap_indices] = 0
    for rank in range(1, n_slots):
        if not len(elements):
            break
        swap_indices, values = draw_shuffle_step(elements, rank, n_slots, seed)
        swap_indices += offsets
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        is_active = update_signatures(set_ids, slots, values)
        elements, set_ids, offsets = (
            elements[is_active],
            set_ids[is_active],
            offsets[is_active],
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key. Equal values hash to different keys in different bands."""
    keys = np.arange(n_bands, dtype=np.uint64) * np.uint64(_SPLITMIX_INCREMENT)
    for slot_values in np.moveaxis(
        signatures.reshape(len(signatures), n_bands, -1), 2, 0
    ):
        keys = mix64(keys + slot_values)
    return keys.view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
