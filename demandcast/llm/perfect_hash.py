"""A hash-and-displace minimal perfect hash that maps n distinct keys to slots 0 to n - 1.

Keys are hashed into buckets, and each bucket stores one *pilot*: the seed of a second hash that maps
all its keys to free slots or, if negative, the encoded slot of its only key. A lookup reads one pilot.

Method: Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (2009).
"""

from __future__ import annotations

import numpy as np

from demandcast.llm.batches import mix64

PILOT = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def hashes_to_buckets(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    return (hashes % np.uint64(bucket_count(n_keys))).astype(np.intp)


def hashes_to_slots(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the slot of each hash, given the pilot of its bucket."""
    displaced = mix64(hashes ^ mix64(pilots.astype(np.uint64))) % np.uint64(n_keys)
    return np.where(pilots < 0, -1 - pilots, displaced.astype(np.intp))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find one pilot per bucket so the distinct 64-bit ``hashes`` map to slots without collisions."""
    n_keys = len(hashes)
    if len(np.unique(hashes)) < n_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = hashes_to_buckets(hashes, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    sorted_indices = np.argsort(buckets, kind="stable")
    pilots = np.zeros(len(bucket_sizes), PILOT)
    occupied = np.zeros(n_keys, bool)

    # Place large buckets first, while most slots are free. Equal-sized buckets are tried as a batch.
    for size in range(bucket_sizes.max(), 1, -1):
        pending = sorted_indices[bucket_sizes[buckets[sorted_indices]] == size].reshape(
            -1, size
        )
        seed = 0
        while len(pending):
            slots = hashes_to_slots(hashes[pending], np.array([seed]), n_keys)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_occurrence.reshape(slots.shape) & ~occupied[slots]).all(
                axis=1
            )
            occupied[slots[placed]] = True
            pilots[buckets[pending[placed, 0]]] = seed
            pending, seed = pending[~placed], seed + 1
    pilots[bucket_sizes == 1] = -1 - np.flatnonzero(~occupied)
    return pilots
