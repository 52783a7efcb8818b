"""Summaries of large key sets that fit into a task: frequent keys and membership.

Keys are 64-bit hashes. They are dealt by their upper bits over ``parts``, so
that sorted keys of one part stand together.
"""

from __future__ import annotations

import numpy as np

from shoplens.llm.words import mix

#: Bits of a filter for each key; about one other key in 150 then passes.
KEY_BITS = 16


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest bytes first, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first, dtype=counts.dtype) if len(keys) else counts


class FrequentKeys:
    """A Misra-Gries summary with ``capacity`` counters.

    Adding counts merges them in. Where more keys than counters are left, all
    counts are lowered by the largest that finds no room. ``lowered`` adds this
    up; it stays below the number of all occurrences divided by the capacity.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lowered = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = added_up(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        over = len(self.keys) - self.capacity
        if over > 0:
            cut = int(np.partition(self.counts, over - 1)[over - 1])
            left = self.counts > cut
            self.keys, self.counts = self.keys[left], self.counts[left] - cut
            self.lowered += cut

    def at_least(self, n: int) -> np.ndarray:
        """Every key that occurred ``n`` times, and perhaps some rarer ones."""
        return self.keys[self.counts >= n - self.lowered]


def _bits(keys: np.ndarray) -> np.ndarray:
    """Five bits of a 64-bit block for each key."""
    block = np.zeros(len(keys), np.uint64)
    for i in range(5):
        block |= np.uint64(1) << (keys >> np.uint64(6 * i) & np.uint64(63))
    return block


def bloom_filter(keys: np.ndarray, most_blocks: int = 1 << 30) -> np.ndarray:
    """The blocks of a Bloom filter that holds ``keys``. With ``most_blocks`` it
    may become too small for its keys, and then lets more others pass."""
    keys = mix(keys)
    blocks = np.zeros(min(max(1, len(keys) * KEY_BITS // 64), most_blocks), np.uint64)
    np.bitwise_or.at(blocks, part_of(keys, len(blocks)), _bits(keys))
    return blocks


class Filters:
    """Bloom filters of several shards. Keys of shards that have none don't pass."""

    def __init__(self, filters: dict[int, np.ndarray]):
        self.shards = np.array(sorted(filters), np.int64)
        self.sizes = np.array([len(filters[x]) for x in self.shards], np.uint64)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1])).astype(np.int64) if filters else np.zeros(0, np.int64)
        self.blocks = np.concatenate([filters[x] for x in self.shards]) if filters else np.zeros(0, np.uint64)

    def hold(self, shard: np.ndarray, keys: np.ndarray) -> np.ndarray:
        if not len(self.shards):
            return np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.shards, shard), len(self.shards) - 1)
        keys = mix(keys)
        place = ((keys >> np.uint64(32)) * self.sizes[at] >> np.uint64(32)).astype(np.int64) + self.starts[at]
        bits = _bits(keys)
        return (self.blocks[place] & bits == bits) & (self.shards[at] == shard)
