"""Packing documents into training sequences of a fixed number of tokens.

Minimum bin slack: for one sequence after another, subset sums over the lengths
still available find the fullest combination, which is then taken away. Only
how many pieces there are of each length matters for that, so the plan is made
from a table with at most one row per length, whatever the size of the corpus,
and one combination serves as many sequences as it can. Spark cuts the texts
into pieces and gives each its place by its rank among pieces of equal length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import stored
from shoplens.llm.tokens import encoder, vocabulary
from shoplens.llm.words import text_chunks

PIECE = "doc_id long, piece int, start long, length long, ids binary, part long, nth long"
#: An ordered corpus is packed in stretches: at most so many, of about so many
#: pieces at least.
STRETCHES, STRETCH_PIECES = 64, 40_000
#: Rows of ranks per task and length up to which they are sent to every task.
SENT_ROWS = 1_000_000


def token_pieces(docs: DataFrame, spec: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Documents as pieces of at most ``size`` ids (little-endian unsigned 32-bit
    in ``ids``), each document ending in ``end_id``. A longer document is cut so
    that all pieces but its first are full. ``nth`` counts the pieces of equal
    length within a ``part``: a task, or where ``docs`` has a ``position``, up to
    ``STRETCH_PIECES`` neighbouring positions. Store the result before using them."""
    ordered = "position" in docs.columns

    def cut(batches):
        encode, part, last = encoder(spec), TaskContext.get().partitionId(), None
        seen = np.zeros(size + 1, np.int64)
        for rows, texts in text_chunks(batches):
            out = []
            for doc_id, position, text in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "position")), texts):
                if ordered and (last is None or position != last + 1 or position - part == STRETCH_PIECES):
                    part, seen = position, np.zeros(size + 1, np.int64)
                last = position
                ids = np.append(encode(text.decode("utf-8", "replace")), np.uint32(end_id)).astype("<u4")
                starts = [0, *range((len(ids) - 1) % size + 1, len(ids), size)]
                for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    out.append((doc_id, i, a, b - a, ids[a:b].tobytes(), part, int(seen[b - a])))
                    seen[b - a] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)],
                                             ["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    position = F.col("position") if ordered else F.lit(None)
    return docs.select(F.col("doc_id").cast("long"), position.cast("long").alias("position"), "text").mapInArrow(cut, PIECE)


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, longest first, whose sum comes closest to ``room`` from below.
    Bit ``s`` of a step's number says that the lengths so far can add up to ``s``."""
    reach, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = (reach | reach << length) & within
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
            if reach >> room:
                break
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return sorted(chosen, reverse=True)


def packing_plan(counts: dict[int, int], size: int) -> tuple[np.ndarray, int]:
    """Where the pieces of each length go, and the number of sequences. Rows
    ``length, first, copies, sequence, offset``: from rank ``first`` on, each
    ``copies`` pieces of this length fill one sequence from ``offset``, starting at
    ``sequence``."""
    left, used = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0)
    sequence, rows = 0, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = [longest, *fullest(rest, size - longest)]
        copies = {length: chosen.count(length) for length in dict.fromkeys(chosen)}
        times = min(left[length] // n for length, n in copies.items())
        offset = 0
        for length, n in copies.items():
            rows.append((length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5), sequence


def in_stretches(by_part: DataFrame) -> DataFrame:
    """``by_part(part, length, n)`` with ``stretch``: neighbouring parts, about
    equally many pieces in each."""
    parts = by_part.groupBy("part").agg(F.sum("n").alias("pieces"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that read documents.
    parts = parts.select("part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"),
                         F.sum("pieces").over(Window.partitionBy()).alias("total"))
    number = F.least(F.lit(STRETCHES), F.ceil(F.col("total") / STRETCH_PIECES))
    return by_part.join(parts.select("part", F.floor(F.col("before") * number / F.col("total")).cast("int").alias("stretch")), "part")


def taking_turns(sequence: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Another order of the numbers below ``number`` that leaves no neighbours together."""
    step = np.maximum(1, (number * 0.618).astype(np.int64))
    while (shared := np.gcd(step, np.maximum(number, 1)) > 1).any():
        step = step + shared
    return sequence * step % np.maximum(number, 1)


def pack_documents(docs: DataFrame, size: int = 2048, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Every document of ``docs(doc_id, text)`` as pieces with a place:
    ``doc_id, piece, start, length, ids, sequence_id, offset``.

    Where ``docs`` has a column ``position`` (long, unique), sequences follow it:
    stretches of documents are packed apart, one after another, and within a
    stretch sequences with long and short documents take turns.

    NULL texts count as empty and hold only ``end_id``. Repeated rows and rows
    without an id are packed like any other. An empty table gives no pieces.
    """
    ordered = "position" in docs.columns
    pieces = stored(token_pieces(docs, vocabulary(tokenizer), size, end_id), "token_pieces")
    by_task = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    by_task = stored(in_stretches(by_task) if ordered else by_task.withColumn("stretch", F.lit(0)), "piece_counts")
    counts: dict[int, dict[int, int]] = {}
    for r in by_task.groupBy("stretch", "length").agg(F.sum("n").alias("n")).collect():
        counts.setdefault(r["stretch"], {})[r["length"]] = r["n"]
    plans, before = [np.zeros((0, 8), np.int64)], 0
    for stretch in sorted(counts):
        own, number = packing_plan(counts[stretch], size)
        plans.append(np.column_stack([own, *(np.full(len(own), x) for x in (stretch, before, number))]))
        before += number
    plan = np.concatenate(plans)
    keys = plan[:, 5] << 56 | plan[:, 0] << 40 | plan[:, 1]

    def place(batches):
        for rows in batches:
            length, rank, stretch = (rows.column(c).to_numpy().astype(np.int64) for c in ("length", "rank", "stretch"))
            own = plan[np.searchsorted(keys, stretch << 56 | length << 40 | rank, side="right") - 1]
            turn, copy = np.divmod(rank - own[:, 1], own[:, 2])
            sequence = own[:, 3] + turn
            if ordered:
                sequence = own[:, 6] + taking_turns(sequence, own[:, 7])
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in names), pa.array(sequence), pa.array(own[:, 4] + copy * length)],
                [*names, "sequence_id", "offset"])

    before = by_task.withColumn("before", F.sum("n").over(
        Window.partitionBy("stretch", "length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).drop("n")
    if by_task.count() <= SENT_ROWS:
        before = F.broadcast(before)
    names = ["doc_id", "piece", "start", "length", "ids"]
    ranked = pieces.join(before, ["part", "length"]).select(*names, "stretch", (F.col("nth") + F.coalesce("before", F.lit(0))).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
