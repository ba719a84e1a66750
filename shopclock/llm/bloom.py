"""A log-frequency Bloom filter: approximate counts in a few bits per key (Talbot and Osborne, 2007).

A count ``c`` is quantized to the *level* ``1 + floor(log2(c))``. A key is inserted once for each level up to
its own, and a lookup probes successive levels until one is absent. Levels can only be overestimated, and
each additional level of error requires another false positive.
"""

import numpy as np

from shopclock.llm.arrays import mix64

# These settings give a false positive rate of about 1 in 90 probes.
BITS_PER_ENTRY = 9.4
BITS_PER_PROBE = 6
_SPARE_BYTES = 8


def count_to_level(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def level_to_count(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.where(levels > 0, np.ldexp(0.75, levels) - 0.5, 0)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a bit-packed filter from distinct 32-bit ``keys`` and their ``counts``, sized by the number of entries."""
    levels = count_to_level(counts)
    bits = np.zeros(8 * int(levels.sum() * BITS_PER_ENTRY / 8 + _SPARE_BYTES), bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for positions in _bit_positions(keys, level, len(bits)):
            bits[positions] = True
    return np.packbits(bits, bitorder="little")


def probe_levels(packed_bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the level of each key, or 0 if the key is not in the filter."""
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.arange(len(keys))
    level = 0
    while len(active_idx):
        levels[active_idx] = level
        level += 1
        positions = _bit_positions(keys[active_idx], level, 8 * len(packed_bits))
        active_idx = active_idx[
            (packed_bits[positions >> 3] >> (positions.astype(np.uint8) & 7) & 1).all(
                axis=0
            )
        ]
    return levels


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    """Compute each key's bit positions for a level by double hashing, with one row per hash function."""
    base_hash, step = (
        mix64(keys.astype(np.uint64) | np.uint64(level << 32))
        .view(np.uint32)
        .reshape(-1, 2)
        .T
    )
    hashes = base_hash + np.arange(BITS_PER_PROBE, dtype=np.uint32)[:, None] * step
    return hashes * np.int64(num_bits) >> 32
