"""Grouping spelling variants: rare words with a frequent word one letter away.

Comparing all words with each other is out of the question, and so is looking up
every word that one change can make of another. Instead, each word's possible
changes are tested against Bloom filters of the vocabulary, one for each word
length, that every task holds. Only changes that pass are shuffled, and a join
with the vocabulary drops those that passed by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.sketches import Filters, bloom_filter, part_of
from shoplens.llm.tables import stored
from shoplens.llm.words import mix

#: Words per filter, and bytes of filters that are sent to every task at once.
#: A larger vocabulary takes several passes, from short words to long ones.
SLICE_WORDS, SENT_BYTES = 1 << 20, 64 << 20
#: Changed words that are tested at once.
PROBES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of Latin letters, with A-Z as a-z."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and code points (a row each) of words of equal length."""
    sizes = np.array([len(x) for x in words])
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        yield at, np.frombuffer("".join(words[i] for i in at).encode("utf-32-le"), np.uint32).reshape(-1, size)


def _terms(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter's value, and the factor of each place; a word's hash is the
    sum of their products, so that a changed letter changes one term."""
    return mix(letters.astype(np.uint64) + np.uint64(1 << 40)), np.cumprod(np.full(letters.shape[-1], _BASE))


def word_filters(words: DataFrame, slices: int) -> DataFrame:
    """``(length, slice, filter)``: Bloom filters of the words of each length,
    cut into slices by hash."""

    def hashes(batches):
        for rows in batches:
            size, key = np.zeros(len(rows), np.int32), np.zeros(len(rows), np.uint64)
            for at, letters in _by_length(rows.column("word").to_pylist()):
                value, factor = _terms(letters)
                size[at], key[at] = letters.shape[1], (value * factor).sum(1, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(size), pa.array(part_of(key, slices)), pa.array(key.view(np.int64))], ["length", "slice", "key"])

    def build(table: pa.Table) -> pa.Table:
        blocks = bloom_filter(table.column("key").to_numpy().view(np.uint64))
        return pa.table({"length": table.column("length")[:1], "slice": table.column("slice")[:1], "filter": pa.array([blocks.tobytes()], pa.binary())})

    return (words.select("word").mapInArrow(hashes, "length int, slice long, key long")
            .groupBy("length", "slice").applyInArrow(build, "length int, slice long, filter binary"))


def changed_words(word: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Hashes of all words made by dropping or replacing one letter of the words
    in ``word``, a row each: ``place, dropped, keys, allowed``. Replacements have
    a column for each letter of ``alphabet``."""
    value, factor = _terms(word)
    letter, size = _terms(alphabet)[0], word.shape[1]
    before = np.zeros((len(word), size + 1), np.uint64)
    np.cumsum(value * factor, axis=1, out=before[:, 1:])
    whole = before[:, -1]
    for i in range(size):
        # Of equal letters in a row, dropping any gives the same word.
        single = word[:, i] != word[:, i + 1] if i + 1 < size else np.ones(len(word), bool)
        yield i, True, (before[:, i] + (whole - before[:, i + 1]) * _UNBASE)[:, None], single[:, None]
        yield i, False, whole[:, None] + (letter[None, :] - value[:, i, None]) * factor[i], alphabet[None, :] != word[:, i, None]


def likely_neighbours(words: DataFrame, filters: Filters, slices: int, alphabet: str) -> DataFrame:
    """``(word, near, dropped)`` for changes of one letter that ``filters`` let pass."""
    letters = np.frombuffer(alphabet.encode("utf-32-le"), np.uint32)
    sent = words.sparkSession.sparkContext.broadcast(filters)

    def probe(batches):
        for rows in batches:
            words, out = rows.column("word").to_pylist(), []
            for places, points in _by_length(words):
                step = max(1, PROBES // max(1, len(letters)))
                for a in range(0, len(places), step):
                    for i, dropped, keys, allowed in changed_words(points[a:a + step], letters):
                        row, column = np.nonzero(allowed)
                        keys = keys[row, column]
                        shard = (points.shape[1] - dropped) * slices + part_of(keys, slices)
                        found = np.flatnonzero(sent.value.hold(shard, keys))
                        for r, c in zip(row[found].tolist(), column[found].tolist()):
                            word = words[places[a + r]]
                            out.append((word, word[:i] + ("" if dropped else alphabet[c]) + word[i + 1:], dropped))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.string(), pa.string(), pa.bool_()))],
                                                 ["word", "near", "dropped"])

    return words.select("word").mapInArrow(probe, "word string, near string, dropped boolean")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all pairs in ``words(word, n)`` that one inserted,
    dropped or replaced letter tells apart, in both directions."""
    slices = words.count() // SLICE_WORDS + 1
    alphabet = "".join(sorted(r[0] for r in words.select(F.explode(F.split("word", ""))).distinct().toLocalIterator() if r[0]))
    filters = stored(word_filters(words, slices), "word_filters")
    passes, size = [[]], 0
    for r in filters.select("length", "slice", F.length("filter").alias("bytes")).orderBy("length", "slice").toLocalIterator():
        if passes[-1] and size + r["bytes"] > SENT_BYTES:
            passes.append([])
            size = 0
        passes[-1].append((r["length"], r["slice"]))
        size += r["bytes"]
    found = []
    for shards in filter(None, passes):
        low, high = shards[0], shards[-1]
        own = filters.where(F.struct("length", "slice").between(F.struct(F.lit(low[0]), F.lit(low[1]).cast("long")),
                                                                F.struct(F.lit(high[0]), F.lit(high[1]).cast("long"))))
        sent = Filters({r["length"] * slices + r["slice"]: np.frombuffer(r["filter"], np.uint64) for r in own.toLocalIterator()})
        # Changed words are as long as the word, or a letter shorter.
        some = words.where(F.length("word").between(low[0], high[0] + 1))
        found.append(stored(likely_neighbours(some, sent, slices, alphabet), "likely_neighbours"))
    if not found:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    likely = found[0]
    for more in found[1:]:
        likely = likely.union(more)
    real = likely.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "near", "near_n", "dropped")
    longer = (real.where("dropped").select(F.col("near").alias("word"), F.col("word").alias("near"))
              .join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"))
    return real.select("word", "near", "near_n").union(longer.select("word", "near", "near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for every word with a form in ``forms(word, form)``: the end
    of the chain. Each round doubles the steps that ``root`` has taken."""
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "last_forms")
        roots = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent word with the word that it is probably a variant of:
    ``word, form, root, n, n_near, form_n``.

    ``words(word)`` has a row for each occurrence. Words count from ``min_length``
    letters and ``min_count`` occurrences (``n``) on. Near words differ by one
    inserted, dropped or replaced letter; there are ``n_near`` of them. A word's
    ``form`` is its near word of largest ``n``, the first in code-point order among
    equals, if that occurs at least ``ratio`` times as often; else NULL. ``root``
    is the last form that forms lead to, or the word itself.

    NULL words don't count, repeated rows are occurrences like any other, and
    other columns are ignored. An empty table gives no words.
    """
    counted = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") >= min_count), "word_counts")
    near = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"),
        F.when(fits, -F.col("best.less")).alias("form_n")), "word_forms")
    return forms.join(last_forms(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
