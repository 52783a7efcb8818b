"""Filling windows of a fixed number of tokens, with hardly any padding.

Best-fit decreasing: overlong documents are cut into full windows and a rest.
From the longest to the shortest, each piece then goes to the open window with
the least room that suffices. A segment tree over the room left finds it.

Pieces of equal length are alike, and so are windows that hold the same. The plan
therefore needs only the number of pieces of each length, and fills many windows
in one step. Spark cuts the texts and looks up each piece's place by its rank.
Windows that still have room at the end are poured together and cut anew.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import stored
from shoplens.llm.tokens import encoder, vocabulary
from shoplens.llm.words import text_chunks

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary, part int, nth long"
PLACED = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]


def full_windows_and_rest(docs: DataFrame, spec: str, size: int, end_id: int) -> DataFrame:
    """Documents as pieces of ``size`` ids and one shorter rest. ``part`` and
    ``nth`` count the pieces of equal length within a task."""

    def cut(batches):
        encode, part = encoder(spec), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for rows, texts in text_chunks(batches):
            out = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts):
                ids = np.append(encode(text.decode("utf-8", "replace")), np.uint32(end_id)).astype("<u4")
                for a in range(0, len(ids), size):
                    piece = ids[a:a + size]
                    out.append((doc_id, a, len(piece), len(ids), piece.tobytes(), part, int(seen[len(piece)])))
                    seen[len(piece)] += 1
            types = [*TYPES[:5], pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], [x.split()[0] for x in PIECE.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


class Rooms:
    """Which amounts of room the open windows have: a segment tree of flags."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.any = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.any[node] = is_open
        while node > 1:
            node >>= 1
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, need: int) -> int | None:
        """The smallest room of at least ``need``."""
        node = need + self.leaves
        if self.any[node]:
            return need
        while node > 1 and (node & 1 or not self.any[node + 1]):
            node >>= 1
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


class Plan(NamedTuple):
    #: Rows ``length, first, copies, window, offset``: from rank ``first`` on, each
    #: ``copies`` pieces of this length go to one window, starting at ``window``.
    places: np.ndarray
    #: Rows ``window, number, filled``: windows that hold the same and have room left.
    open: np.ndarray
    windows: int


def best_fit(counts: dict[int, int], size: int) -> Plan:
    """Where the pieces of each length go, for ``counts`` pieces by length."""
    rooms, held, places, windows = Rooms(size), {}, [], 0

    def put(room: int, first: int, number: int) -> None:
        if number:
            held.setdefault(room, []).append((first, number))
            rooms.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                room, first, number = size, windows, max(1, left // (size // length))
                windows += number
            else:
                first, number = held[room].pop()
                if not held[room]:
                    rooms.mark(room, False)
            copies = min(left, room // length)
            used = min(number, left // copies)
            places.append((length, rank, copies, first, size - room))
            put(room - copies * length, first, used)
            put(room, first + used, number - used)
            rank += used * copies
            left -= used * copies
    rest = [(first, number, size - room) for room, runs in held.items() for first, number in runs if room]
    return Plan(np.array(sorted(places), np.int64).reshape(-1, 5), np.array(sorted(rest), np.int64).reshape(-1, 3), windows)


class Pour:
    """Windows with much room as one stream, cut into full windows. What is left
    at its end is cut at powers of two, which need no padding either."""

    def __init__(self, plan: Plan, size: int, spare: int):
        filled = plan.open[:, 2]
        self.runs = plan.open[(size - filled > spare) & (filled & (filled - 1) != 0)]
        ends = np.cumsum(self.runs[:, 1] * self.runs[:, 2])
        self.starts, total = np.concatenate(([0], ends)), int(ends[-1]) if len(ends) else 0
        self.size, self.first, self.full = size, plan.windows, total // size * size
        self.tail = [self.full]
        while self.tail[-1] < total:
            self.tail.append(self.tail[-1] + (1 << (total - self.tail[-1]).bit_length() - 1))

    def positions(self, window: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Places in the stream; -1 for windows that stay as they are."""
        if not len(self.runs):
            return np.full(len(window), -1)
        at = np.maximum(np.searchsorted(self.runs[:, 0], window, side="right") - 1, 0)
        first, number, filled = self.runs[at].T
        return np.where((window >= first) & (window < first + number), self.starts[at] + (window - first) * filled + offset, -1)

    def cuts(self, at: int, length: int):
        """The parts ``length, window, offset`` of a piece that starts at ``at``."""
        end = at + length
        while at < end:
            if at < self.full:
                window, start = self.first + at // self.size, at // self.size * self.size
                stop = start + self.size
            else:
                i = int(np.searchsorted(self.tail, at, side="right"))
                window, start, stop = self.first + self.full // self.size + i - 1, self.tail[i - 1], self.tail[i]
            yield min(end, stop) - at, window, at - start
            at = min(end, stop)


def fill_windows(docs: DataFrame, size: int = 2048, tokenizer: str | None = None, end_id: int = 1, spare: int = 16) -> DataFrame:
    """Every document of ``docs(doc_id, text)`` as pieces with a place: ``doc_id,
    start, length, doc_tokens, ids, sequence_id, offset``, with ids as
    little-endian unsigned 32-bit numbers and ``end_id`` after each document.

    A sequence has at most ``size`` ids. It lacks up to ``spare`` of them, or has
    a power of two. NULL texts count as empty and hold only ``end_id``. Repeated
    rows and rows without an id are packed like any other. Other columns are
    ignored. An empty table gives no pieces.
    """
    pieces = stored(full_windows_and_rest(docs, vocabulary(tokenizer), size, end_id), "window_pieces")
    by_task = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "window_counts")
    plan = best_fit({r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    pour, keys = Pour(plan, size, spare), plan.places[:, 0] << 44 | plan.places[:, 1]

    def place(batches):
        for rows in batches:
            length, rank = (rows.column(c).to_numpy() for c in ("length", "rank"))
            own = plan.places[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
            turn, copy = np.divmod(rank - own[:, 1], own[:, 2])
            window, offset = own[:, 3] + turn, own[:, 4] + copy * length
            at = pour.positions(window, offset)
            stay, moved = pa.array(at < 0), rows.filter(pa.array(at >= 0))
            yield pa.RecordBatch.from_arrays([*rows.filter(stay).columns[:5], pa.array(window[at < 0]), pa.array(offset[at < 0])], names)
            out = []
            for (doc_id, start, n, total, ids, _), first in zip(zip(*(c.to_pylist() for c in moved.columns)), at[at >= 0].tolist()):
                done = 0
                for part, to, where in pour.cuts(first, n):
                    out.append((doc_id, start + done, part, total, ids[4 * done:4 * (done + part)], to, where))
                    done += part
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), TYPES)], names)

    names = [x.split()[0] for x in PLACED.split(", ")]
    before = by_task.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).drop("n")
    ranked = pieces.join(before, ["part", "length"]).select(*names[:5], (F.col("nth") + F.coalesce("before", F.lit(0))).alias("rank"))
    return ranked.mapInArrow(place, PLACED)
