"""A minimal perfect hash over 64-bit keys, built bucket by bucket.

A key's bucket has a few levels of slots, two for each key that is left. A key that
has a slot of a level to itself stays there, all others go on to the next level. The
slots in use, counted from the first bucket's first level, number all keys without
gaps. About three bits a key are stored (Limasset et al., SEA 2017).
"""

from __future__ import annotations

import numpy as np

from simtrend.llm.words import mix

BUCKETS = 256
SLOTS_PER_KEY = 2


def bucket_of(keys: np.ndarray) -> np.ndarray:
    """The bucket of each key."""
    return (mix(keys.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)


def _slots(keys: np.ndarray, level: int, sizes: np.ndarray) -> np.ndarray:
    salted = keys.astype(np.uint64) ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(salted) % np.maximum(sizes, 1).astype(np.uint64)).astype(np.int64)


def build_bucket(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Number the different ``keys`` of one bucket: its level sizes, its slots, and the keys' order by number."""
    sizes, slots, order, left = [], [], [], np.arange(len(keys))
    while len(left):
        size = SLOTS_PER_KEY * len(left)
        slot = _slots(keys[left], len(sizes), np.full(1, size))
        alone = np.bincount(slot, minlength=size) == 1
        stays = alone[slot]
        order.append(left[stays][np.argsort(slot[stays])])
        sizes.append(size)
        slots.append(alone)
        left = left[~stays]
    return sizes, np.concatenate([np.zeros(0, bool), *slots]), np.concatenate([np.zeros(0, np.int64), *order])


class PerfectHash:
    """Numbers keys from 0; ``keys`` holds them by number, so that a key that is not there is told apart."""

    def __init__(self, buckets: dict[int, tuple[list[int], np.ndarray, np.ndarray]]):
        """``buckets`` gives the level sizes, the slots and the keys by number of each bucket that has any."""
        depth = max((len(sizes) for sizes, _, _ in buckets.values()), default=0)
        self.sizes = np.zeros((BUCKETS, depth), np.int64)
        for bucket, (sizes, _, _) in buckets.items():
            self.sizes[bucket, : len(sizes)] = sizes
        self.starts = (np.cumsum(self.sizes) - self.sizes.reshape(-1)).reshape(self.sizes.shape)
        rising = [buckets[x] for x in sorted(buckets)]
        used = np.concatenate([np.zeros(0, bool), *(slots for _, slots, _ in rising)])
        self.number = np.where(used, np.cumsum(used, dtype=np.int32) - 1, -1).astype(np.int32)
        self.keys = np.concatenate([np.zeros(0, np.int64), *(keys for _, _, keys in rising)])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 if it has none."""
        found = np.full(len(keys), -1, np.int64)
        left, bucket = np.arange(len(keys)), bucket_of(keys)
        for level in range(self.sizes.shape[1]):
            sizes = self.sizes[bucket[left], level]
            left, sizes = left[sizes > 0], sizes[sizes > 0]
            number = self.number[self.starts[bucket[left], level] + _slots(keys[left], level, sizes)]
            found[left] = number
            left = left[number < 0]
        known = found >= 0
        found[known] = np.where(self.keys[found[known]] == keys[known], found[known], -1)
        return found
