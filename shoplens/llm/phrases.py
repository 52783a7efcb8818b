"""Finding phrases: words that occur together more often than apart.

Most sequences of words are rare, and their number grows with the corpus. A
first pass finds which may be frequent: each task sends the hashes of its word
sequences, counted, to their hash partitions, where Misra-Gries summaries keep
all that reach the threshold. A second pass counts only what these let through,
by its words and so exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.sketches import Filters, FrequentKeys, added_up, bloom_filter, packed, part_of, unpacked
from shoplens.llm.tables import stored
from shoplens.llm.words import mix, sequence_hashes, text_chunks, word_hashes

#: Longest phrase, in words.
LONGEST = 4
#: Bytes of text per hash partition, and of the filters sent to every task. A
#: corpus with more frequent phrases than these hold counts more rare ones.
PART_BYTES, SENT_BYTES = 8 << 20, 64 << 20
#: Phrases don't reach over these characters.
BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)


def word_runs(texts: list[bytes], langs: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length ``n`` up to ``LONGEST``: the hashes of all runs of ``n``
    words within a piece of text, and the place of their first words among all
    words. Runs of different languages have different hashes."""
    pieces = [text.translate(BREAKS).split(b"\n") for text in texts]
    words, counts = word_hashes([piece for text in pieces for piece in text])
    piece = np.repeat(np.arange(len(counts)), counts)
    seeds = {lang: word_hashes([lang.encode()], fold=False)[0].sum(dtype=np.uint64) for lang in set(langs)}
    seed = np.repeat(np.repeat(np.array([seeds[x] for x in langs], np.uint64), [len(text) for text in pieces]), counts)
    for n in range(1, LONGEST + 1):
        runs = sequence_hashes(words, n)
        first = np.flatnonzero(piece[:len(runs)] == piece[n - 1:])
        yield n, mix(runs[first] + seed[first] * np.uint64(2 * n + 1)), first


def maybe_frequent(docs: DataFrame, min_count: int, parts: int) -> Filters:
    """Filters by hash partition that let every run with ``min_count`` occurrences pass."""

    def send(batches):
        for rows, texts in text_chunks(batches):
            keys = np.concatenate([x for _, x, _ in word_runs(texts, rows.column("lang").to_pylist())])
            keys, counts = added_up(keys, np.ones(len(keys), np.uint32))
            part = part_of(keys, parts)
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(keys)] if len(keys) else [0]
            out = [(int(part[a]), int(counts[a:b].sum()), packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(counts[a:b]))
                   for a, b in zip(edges, edges[1:])]
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)],
                                             ["part", "mass", "keys", "counts"])

    def summarise(table: pa.Table) -> pa.Table:
        frequent = FrequentKeys(sum(table.column("mass").to_pylist()) // min_count + 1)
        held, size = [], 0
        for i in range(len(table)):
            keys = np.cumsum(unpacked(table.column("keys")[i].as_buffer(), np.uint64), dtype=np.uint64)
            held.append((keys, unpacked(table.column("counts")[i].as_buffer(), np.uint32).astype(np.int64)))
            size += len(keys)
            if size > max(frequent.capacity, 1 << 16) or i == len(table) - 1:
                frequent.add(np.concatenate([x for x, _ in held]), np.concatenate([n for _, n in held]))
                held, size = [], 0
        found = bloom_filter(frequent.at_least(min_count), max(1, SENT_BYTES // 8 // parts))
        return pa.table({"part": table.column("part")[:1], "filter": pa.array([found.tobytes()], pa.binary())})

    sent = docs.mapInArrow(send, "part long, mass long, keys binary, counts binary")
    found = sent.groupBy("part").applyInArrow(summarise, "part long, filter binary")
    return Filters({r["part"]: np.frombuffer(r["filter"], np.uint64) for r in found.toLocalIterator()})


def run_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """``(lang, phrase, n)`` of all runs of up to ``LONGEST`` words with at least
    ``min_count`` occurrences; the empty phrase counts all words of a language."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    sent = docs.sparkSession.sparkContext.broadcast(maybe_frequent(docs, min_count, parts))

    def count(batches):
        for rows, texts in text_chunks(batches):
            langs = rows.column("lang").to_pylist()
            words = b"\n".join(texts).lower().translate(BREAKS).split()
            ends = np.cumsum([len(text.translate(BREAKS).split()) for text in texts])
            out = [(lang, "", int(n)) for lang, n in zip(langs, np.diff(ends, prepend=0))]
            for n, keys, first in word_runs(texts, langs):
                passed = np.flatnonzero(sent.value.hold(part_of(keys, parts), keys))
                _, one, number = np.unique(keys[passed], return_index=True, return_counts=True)
                at = first[passed[one]]
                own = np.searchsorted(ends, at, side="right")
                out += [(langs[i], b" ".join(words[a:a + n]).decode("utf-8", "replace"), k)
                        for i, a, k in zip(own.tolist(), at.tolist(), number.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), (pa.string(), pa.string(), pa.int64()))],
                                             ["lang", "phrase", "n"])

    counted = docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def find_phrases(docs: DataFrame, min_count: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each language of ``docs(lang, text)``, best first:
    ``lang, rank, phrase, a, l, r, n, score``.

    Texts are read with A-Z as a-z and cut at punctuation and line breaks. A
    phrase of two to four words occurs ``a`` times, at least ``min_count``. Cut in
    two, its parts occur ``l`` and ``r`` times, and ``score`` is a million times the
    share ``2a / (l + r)``, rounded down; the cut with the lowest score counts. A
    phrase is left out if a longer one around it has ``covered`` percent of its
    occurrences. ``n`` is the number of words in the language.

    NULL texts are empty, a NULL language is ``und``, and repeated rows count like
    any other. Other columns are ignored. An empty table gives no phrases.
    """
    runs = stored(run_counts(docs, min_count), "run_counts")
    parts, words = runs.where("phrase != ''"), F.split("phrase", " ")
    phrases = parts.withColumn("words", words).where(F.size("words") > 1).withColumnRenamed("n", "a")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    cut = (cut.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
           .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    # Decimals, as the product may pass 64 bits.
    score = F.expr("(2000000BD * cast(a as decimal(20))) div (cast(l as decimal(20)) + cast(r as decimal(20)))")
    scored = cut.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("best"))
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda i: F.array_join(F.slice("words", i, m), " "))))
    around = (phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    best = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered * F.col("best.a"), F.lit(True)))
            .select("lang", "phrase", "best.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = runs.where("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
