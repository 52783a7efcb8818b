"""Scoring texts with an interpolated word-pair model.

The probability of a word after another mixes three estimates: how often the
pair occurred after its first word, the word's share of all words, and an equal
share for every word. The mixing weights depend on how frequent the first word
is. Expectation-maximisation learns them on deleted counts: each token is held
out of the counts that predict it.

No table of the vocabulary or of word pairs is sent to the tasks, as both grow
with the corpus. Texts are stored as blocks of numbered words. Each block asks
for the totals of the words and pairs it holds, in sorted lists by range of
hashes, and gets them back in the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.sketches import packed, part_of, unpacked
from shoplens.llm.tables import stored
from shoplens.llm.words import mix, text_chunks, word_hashes

#: Bytes of text in a block, and of the blocks whose counts one task adds up.
BLOCK_BYTES, RANGE_BYTES = 4 << 20, 16 << 20
END = np.uint64(0x1F83D9ABFB41BD6B)
BUCKETS, STEPS = 16, 4
BLOCK = "block long, ids array<long>, held array<boolean>, sizes array<int>, words binary, tokens binary"


def _pairs(tokens: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token; texts start after an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.concatenate(([0], np.cumsum(sizes)[:-1]))] = end
    return before, tokens


def token_blocks(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, held)`` as blocks: word hashes in order, and each
    text's words as places among them, an end mark last."""

    def build(batches):
        number = TaskContext.get().partitionId() << 32
        for rows, texts in text_chunks(batches, BLOCK_BYTES):
            hashes, counts = word_hashes(texts)
            hashes = np.insert(hashes, np.cumsum(counts), END)
            words, tokens = np.unique(hashes, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], kind) for x, kind in (
                    (number, pa.int64()), (rows.column("doc_id").to_pylist(), pa.list_(pa.int64())),
                    (rows.column("held").to_pylist(), pa.list_(pa.bool_())), ((counts + 1).astype(np.int32), pa.list_(pa.int32())),
                    (packed(np.diff(words, prepend=np.uint64(0))), pa.binary()), (packed(tokens.astype(np.uint32)), pa.binary()))],
                [x.split()[0] for x in BLOCK.split(", ")])
            number += 1

    return docs.mapInArrow(build, BLOCK)


class Block:
    """One row of ``token_blocks``, with its word pairs in order of their hash."""

    def __init__(self, row: dict):
        self.ids, self.held = row["ids"], np.array(row["held"], bool)
        self.sizes = np.array(row["sizes"], np.int64)
        self.words = np.cumsum(unpacked(row["words"], np.uint64), dtype=np.uint64)
        tokens = unpacked(row["tokens"], np.uint32).astype(np.int32)
        self.before, self.tokens = _pairs(tokens, self.sizes, int(np.searchsorted(self.words, END)))
        self.learn = np.repeat(~self.held, self.sizes)
        self.pairs, self.pair = np.unique(mix(self.words[self.before]) + self.words[tokens], return_inverse=True)

    def keys(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sorted words and pairs, each with its count in the texts to learn from."""
        return [(keys, np.bincount(where[self.learn], minlength=len(keys)).astype(np.uint32))
                for keys, where in ((self.words, self.tokens), (self.pairs, self.pair))]


def _rows(batches):
    """One row after another, as only one block's arrays fit into a task."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def block_totals(blocks: DataFrame, ranges: int) -> DataFrame:
    """``(block, kind, part, totals, tokens, types)``: for each block the corpus
    counts of its words (kind 0) and pairs (1) in one range of hashes. Rows with
    block -1 hold the sum and number of distinct keys of a range."""

    def ask(batches):
        for row in _rows(batches):
            out = []
            for kind, (keys, counts) in enumerate(Block(row).keys()):
                part = part_of(keys, ranges)
                edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(keys)]
                out += [(kind, int(part[a]), row["block"], packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(counts[a:b]))
                        for a, b in zip(edges, edges[1:])]
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], ["kind", "part", "block", "keys", "counts"])

    def add(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in table.column("keys").to_pylist()]
        counts = np.concatenate([unpacked(x, np.uint32) for x in table.column("counts").to_pylist()])
        ends = np.cumsum([len(x) for x in keys])
        _, where = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(where, counts).astype(np.uint64)
        answers = [packed(x) for x in np.split(total[where], ends[:-1])]
        n = len(answers) + 1
        return pa.table({"block": [*table.column("block").to_pylist(), -1], "kind": [table.column("kind")[0].as_py()] * n,
                         "part": [table.column("part")[0].as_py()] * n, "totals": [*answers, None],
                         "tokens": [0] * (n - 1) + [int(total.sum())], "types": [0] * (n - 1) + [int((total > 0).sum())]},
                        schema=pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("part", pa.int64()),
                                          ("totals", pa.binary()), ("tokens", pa.int64()), ("types", pa.int64())]))

    return (blocks.mapInArrow(ask, "kind int, part long, block long, keys binary, counts binary").groupBy("kind", "part")
            .applyInArrow(add, "block long, kind int, part long, totals binary, tokens long, types long"))


def _answers(row: dict) -> list[np.ndarray]:
    """The totals of a block's words and pairs, in the order of its keys."""
    parts = sorted(row["answers"], key=lambda x: (x["kind"], x["part"]))
    return [np.concatenate([unpacked(x["totals"], np.uint64) for x in parts if x["kind"] == kind]).astype(np.float64) for kind in (0, 1)]


def _bucket(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(count, 0) + 1).astype(np.int64), BUCKETS - 1)


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(np.maximum(a, 0), b, out=np.zeros(len(a)), where=b > 0)


def held_out_shares(met: DataFrame, n: int) -> DataFrame:
    """``(bucket, pair, word, n)``: how many tokens have these shares, in steps of
    a quarter of a doubling, when the token itself is left out of all counts."""

    def steps(share):
        return np.where(share > 0, np.round(np.log2(np.maximum(share, 1e-300)) * STEPS), 1).astype(np.int64)

    def count(batches):
        for row in _rows(batches):
            block, (word, pair) = Block(row), _answers(row)
            own = block.learn
            first = word[block.before[own]] - 1
            keys = np.stack([_bucket(first), steps(_ratio(pair[block.pair[own]] - 1, first)),
                             steps((word[block.tokens[own]] - 1) / max(n - 1, 1))])
            code, number = np.unique(((keys[0] << 20) + (keys[1] + 2**19)) * 2**20 + keys[2] + 2**19, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                code >> 40, (code >> 20 & 0xFFFFF) - 2**19, (code & 0xFFFFF) - 2**19, number.astype(np.int64))], ["bucket", "pair", "word", "n"])

    out = met.mapInArrow(count, "bucket long, pair long, word long, n long")
    return out.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n"))


def mixture_weights(shares: np.ndarray, types: int, rounds: int = 40) -> np.ndarray:
    """Weights of pair share, word share and equal share for each bucket, by
    expectation-maximisation over rows ``bucket, pair, word, n``."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    share = np.where(shares[:, 1:3] > 0, 0, 2.0 ** (shares[:, 1:3] / STEPS))
    share = np.column_stack([share, np.full(len(share), 1 / (types + 1))])
    bucket = shares[:, 0].astype(int)
    for _ in range(rounds):
        part = weights[bucket] * share
        part *= (shares[:, 3] / part.sum(1))[:, None]
        # A token for each estimate keeps all weights above zero.
        weights = np.stack([np.bincount(bucket, part[:, i], BUCKETS) for i in range(3)], 1) + 1.0
        weights /= weights.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, held_out: Column | None = None) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score``.

    A text's tokens are its words and one end; NULL counts as empty. The model
    learns from rows where ``held_out`` isn't true. ``n_known`` counts tokens seen
    there, ``base_score`` is the log10 probability by smoothed word counts alone
    and ``score`` that of the mixture.
    """
    held = F.coalesce(held_out, F.lit(False)) if held_out is not None else F.lit(False)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = stored(token_blocks(docs.select(F.col("doc_id").cast("long"), "text", held.alias("held"))), "token_blocks")
    totals = stored(block_totals(blocks, size // RANGE_BYTES + 1), "token_totals")
    sums = totals.where("block = -1 and kind = 0").agg(F.sum("tokens"), F.sum("types")).first()
    n, types = (int(x or 0) for x in sums)
    answers = totals.where("block >= 0").groupBy("block").agg(F.collect_list(F.struct("kind", "part", "totals")).alias("answers"))
    shares = held_out_shares(blocks.join(answers, "block"), n).toArrow()
    weights = mixture_weights(np.column_stack([shares.column(c).to_numpy() for c in ("bucket", "pair", "word", "n")]).astype(float), types)

    def score(batches):
        for row in _rows(batches):
            block, (word, pair) = Block(row), _answers(row)
            own, first = word[block.tokens], word[block.before]
            w = weights[_bucket(first)]
            p = w[:, 0] * _ratio(pair[block.pair], first) + w[:, 1] * own / max(n, 1) + w[:, 2] / (types + 1)
            starts = np.cumsum(block.sizes) - block.sizes
            base = np.log10((own + 0.5) / (n + 0.5 * (types + 1)))
            columns = [block.ids, block.held, block.sizes, np.add.reduceat((own > 0).astype(np.int64), starts),
                       np.full(len(starts), n), np.add.reduceat(base, starts), np.add.reduceat(np.log10(p), starts)]
            kinds = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)],
                                             ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.join(answers, "block").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
