"""Word hashes of many texts at once, for tasks that count or compare words.

A word is a run of bytes other than blank and the control characters 9 to 13,
usually with A-Z read as a-z. ``bytes.lower`` and ``bytes.split`` follow the same rules.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once, which bounds a task's memory.
BLOCK = 1 << 18

_rng = np.random.Generator(np.random.PCG64(20240301))
_BYTE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that order and equality of the
    results look random; a bijection."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers_up_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _UNBASE)):
            powers = np.full(n, base, np.uint64)
            powers[0] = 1
            _powers[i] = np.cumprod(powers)
    return _powers


def _hash_block(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words of one block, which ends in white space."""
    space = SPACE[block]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    up, down = _powers_up_to(len(block) + 1)
    total = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(_BYTE[block] * up[: len(block)], out=total[1:])
    return starts, mix((total[ends] - total[starts]) * down[starts])


def word_hashes(texts: list[bytes], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of ``texts`` in order, and how many words
    each text has. Long texts are cut between words, never inside one. Without
    ``fold``, A-Z and a-z differ."""
    joined = b"\n".join(texts) + b"\n"
    joined = np.frombuffer(joined.lower() if fold else joined, np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(joined):
        end = min(at + BLOCK, len(joined))
        while not SPACE[joined[end - 1]]:  # up to the end of the word
            ahead = np.flatnonzero(SPACE[joined[end:end + BLOCK]])
            end = end + int(ahead[0]) + 1 if len(ahead) else min(end + BLOCK, len(joined))
        found, values = _hash_block(joined[at:end])
        starts.append(found + at)
        hashes.append(values)
        at = end
    ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    if not texts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    before = np.searchsorted(np.concatenate(starts), ends)
    return np.concatenate(hashes), np.diff(before, prepend=0)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring words."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    value = words[: len(words) - n + 1].copy()
    for i in range(1, n):
        value = mix(value) + words[i:len(words) - n + 1 + i]
    return mix(value)


def text_chunks(batches: Iterable[pa.RecordBatch], limit: int = 1 << 22) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of Arrow batches whose column ``text`` holds about ``limit`` bytes
    (one row at least), with the texts as bytes; NULL texts come as empty."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        at = 0
        while at < len(batch):
            sizes = np.cumsum([len(x.as_buffer() or b"") if x.is_valid else 0 for x in texts[at:at + 4096]])
            n = max(1, int(np.searchsorted(sizes, limit)))
            yield batch.slice(at, n), [x or b"" for x in texts[at:at + n].to_pylist()]
            at += n
    free_memory()


def free_memory() -> None:
    """Return what a task no longer needs to the machine. Python processes wait for
    the next task, and would keep it beside those that are at work."""
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):
        libc.malloc_trim(0)
