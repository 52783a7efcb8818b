"""Which products are rated by the same users, without listing the pairs.

Pairs of products grow with the square of what a user rates, so they never leave
the task that counts them. Users' ratings are dealt into cells instead: a cell has
some of the products to find neighbours for, a part of all products to find them
among, and the users who rated both. A task counts the pairs of a cell product by
product and returns what is asked for: the best, or single pairs. There are as
many cells as shuffle partitions, so more of these make each one smaller.

``weights`` always stands for ``(user_id, product_id, m, n)``: the ``m`` ratings of
a product by a user, of ``n`` that the product has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of the products that neighbours are looked for among.
PARTS = 4
#: Pairs of ratings that a task has in memory at once.
PAIRS = 1 << 20

COUNTED = "product_id long, other_id long, co_count long, na long, nb long"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _slot(product: str, slots: int) -> Column:
    return F.pmod(F.xxhash64(product), F.lit(slots)).cast("int")


def _block(df: DataFrame) -> Column:
    return _slot("product_id", max(1, _partitions(df) // PARTS)).alias("block")


def _in_cells(df: DataFrame) -> DataFrame:
    # A cell takes far more work than its size tells, so small ones stay apart.
    return df.repartition(_partitions(df), "block", "part")


def _cells(weights: DataFrame, sources: DataFrame | None) -> DataFrame:
    """A row per cell and user: ``a, ma, na`` of the products to find neighbours
    for (those in ``sources``, or all) and ``b, mb, nb`` of the others."""
    rated = weights.where("user_id is not null")
    wanted = rated if sources is None else rated.join(sources.select("product_id").distinct(), "product_id", "left_semi")
    packed = F.collect_list(F.struct("product_id", "m", "n"))
    left = wanted.groupBy("user_id", _block(weights)).agg(packed.alias("x"))
    right = rated.groupBy("user_id", _slot("product_id", PARTS).alias("part")).agg(packed.alias("y"))
    return _in_cells(left.join(right, "user_id").select(
        "block", "part", F.col("x.product_id").alias("a"), F.col("x.m").alias("ma"), F.col("x.n").alias("na"),
        F.col("y.product_id").alias("b"), F.col("y.m").alias("mb"), F.col("y.n").alias("nb")))


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after another."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


def _flat(table: pa.Table, *names: str) -> tuple[np.ndarray, ...]:
    """The values of list columns of equal lengths, then these lengths."""
    lists = [table.column(name).combine_chunks() for name in names]
    return *(x.flatten().to_numpy() for x in lists), np.diff(lists[0].offsets.to_numpy()).astype(np.int64)


class _Cell:
    """The products of one cell and how often each two are rated together."""

    def __init__(self, table: pa.Table):
        a, ma, na, own = _flat(table, "a", "ma", "na")
        b, self.mb, nb, self.length = _flat(table, "b", "mb", "nb")
        self.start = np.cumsum(self.length) - self.length
        self.others, first, self.column = np.unique(b, return_index=True, return_inverse=True)
        self.nb = nb[first]
        order = np.argsort(a, kind="stable")
        self.row, self.ma = np.repeat(np.arange(len(own)), own)[order], ma[order]
        self.products, self.head, self.raters = np.unique(a[order], return_index=True, return_counts=True)
        self.na = na[order][self.head]

    def _pairs(self, low: int, high: int, first: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and weights of the pairs of the ratings from ``low`` to ``high``."""
        row = self.row[low:high]
        at = _spans(self.start[row], self.length[row])
        product = np.searchsorted(self.head, np.arange(low, high), "right") - 1 - first
        key = np.repeat(product * len(self.others), self.length[row]) + self.column[at]
        return key, np.repeat(self.ma[low:high], self.length[row]) * self.mb[at]

    def counts(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``product, na``, the places in ``others`` that it is rated together
        with, in order, and how often."""
        before = np.concatenate(([0], np.cumsum(self.length[self.row])))
        end = self.head + self.raters
        at, width = 0, len(self.others)
        while at < len(self.products):
            low = self.head[at]
            stop = max(at + 1, int(np.searchsorted(before[end], before[low] + PAIRS, "right")))
            high = end[stop - 1]
            size, space = before[high] - before[low], (stop - at) * width
            if size > PAIRS or space <= 8 * size:
                cuts = np.unique(np.append(np.searchsorted(before, np.arange(before[low], before[high], PAIRS)), high))
                total = np.zeros(space)
                for x, y in zip(cuts, cuts[1:]):
                    total += np.bincount(*self._pairs(x, y, at), minlength=space)
                key = np.flatnonzero(total)
                total = total[key]
            else:
                key, weight = self._pairs(low, high, at)
                key, where = np.unique(key, return_inverse=True)
                total = np.bincount(where, weight)
            cuts = np.searchsorted(key, np.arange(stop - at + 1) * width).tolist()
            for i, (x, y) in enumerate(zip(cuts, cuts[1:]), at):
                place, co = key[x:y] - (i - at) * width, total[x:y].astype(np.int64)
                other = self.others[place] != self.products[i]
                yield self.products[i], self.na[i], place[other], co[other]
            at = stop


def cosine(co, na, nb):
    """``co / sqrt(na * nb)``, of numpy arrays."""
    return co / np.sqrt(na * nb)


def squared_cosine(co, na, nb):
    """``co² / (na * nb)``, of numpy arrays."""
    return co * co / (na * nb)


def _best(score: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, best first; ties go to the first place."""
    high = np.flatnonzero(score >= np.partition(score, -n)[-n]) if len(score) > n else np.arange(len(score))
    return high[np.argsort(-score[high], kind="stable")][:n]


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    """Rows of arrays and single numbers, which count for each item of the row's last array."""
    names = [column.split()[0] for column in schema.split(", ")]
    sizes = [len(row[-1]) for row in rows]
    columns = [np.concatenate(c) if isinstance(c[0], np.ndarray) else np.repeat(np.array(c, np.int64), sizes)
               for c in zip(*rows)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table(columns, names)


def nearest(weights: DataFrame, n: int, score: Callable = cosine, sources: DataFrame | None = None) -> DataFrame:
    """``product_id, other_id, co_count, na, nb``: for each product (of ``sources``,
    or all) the ``n`` others of highest ``score`` from every part, ties to the
    smaller id. The ``n`` best of all are among them."""

    def run(table: pa.Table) -> pa.Table:
        cell, rows = _Cell(table), []
        for product, na, place, co in cell.counts():
            nb = cell.nb[place]
            top = _best(score(co, na, nb), n)
            rows.append((product, cell.others[place[top]], co[top], na, nb[top]))
        return _table(COUNTED, rows)

    return _cells(weights, sources).groupBy("block", "part").applyInArrow(run, COUNTED)


def nearest_unseen(weights: DataFrame, asked: DataFrame, seen: DataFrame, n: int) -> DataFrame:
    """The same by cosine for each ``(user_id, product_id)`` of ``asked``, among the
    products that the user has no row for in ``seen(user_id, product_id)``."""
    schema = f"user_id long, {COUNTED}"
    asked = asked.select("user_id", "product_id").distinct()
    users = asked.groupBy("user_id", _block(weights)).agg(F.collect_list("product_id").alias("asked"))
    known = (seen.join(asked.select("user_id").distinct(), "user_id", "left_semi")
             .groupBy("user_id", _slot("product_id", PARTS).alias("part")).agg(F.collect_set("product_id").alias("seen")))
    questions = (users.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).join(known, ["user_id", "part"], "left")
                 .select("block", "part", "user_id", "asked", F.coalesce("seen", F.array().cast("array<long>")).alias("seen")))

    def run(table: pa.Table, questions: pa.Table) -> pa.Table:
        if not len(table) or not len(questions):
            return _table(schema, [])
        cell, rows = _Cell(table), []
        user = questions.column("user_id").to_numpy()
        product, count = _flat(questions, "asked")
        owner = np.repeat(np.arange(len(user)), count)
        order = np.argsort(product, kind="stable")
        product, owner = product[order], owner[order]
        seen, count = _flat(questions, "seen")
        ends = np.cumsum(count)
        hidden = np.zeros(len(cell.others), bool)
        column = np.minimum(np.searchsorted(cell.others, seen), len(hidden) - 1)
        for asked, na, place, co in cell.counts():
            value = cosine(co, na, cell.nb[place])
            for who in owner[slice(*np.searchsorted(product, [asked, asked + 1]))]:
                own = slice(ends[who] - count[who], ends[who])
                own = column[own][cell.others[column[own]] == seen[own]]
                hidden[own] = True
                left = np.flatnonzero(~hidden[place])
                hidden[own] = False
                top = left[_best(value[left], n)]
                rows.append((user[who], asked, cell.others[place[top]], co[top], na, cell.nb[place[top]]))
        return _table(schema, rows)

    return (_cells(weights, asked).groupBy("block", "part")
            .cogroup(_in_cells(questions).groupBy("block", "part")).applyInArrow(run, schema))


def counted_pairs(weights: DataFrame, pairs: DataFrame) -> DataFrame:
    """The same columns for those of ``pairs(product_id, other_id)`` that some user rated both of."""
    pairs = pairs.select("product_id", "other_id").distinct()
    asked = pairs.select(_block(weights), _slot("other_id", PARTS).alias("part"), "product_id", "other_id")

    def run(table: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(table) or not len(asked):
            return _table(COUNTED, [])
        cell, rows = _Cell(table), []
        first, second = (asked.column(c).to_numpy() for c in ("product_id", "other_id"))
        order = np.argsort(first, kind="stable")
        first, second = first[order], second[order]
        for product, na, place, co in cell.counts():
            wanted = second[slice(*np.searchsorted(first, [product, product + 1]))]
            if not len(wanted) or not len(place):
                continue
            found = np.minimum(np.searchsorted(cell.others[place], wanted), len(place) - 1)
            found = found[cell.others[place[found]] == wanted]
            rows.append((product, cell.others[place[found]], co[found], na, cell.nb[place[found]]))
        return _table(COUNTED, rows)

    return (_cells(weights, pairs).groupBy("block", "part")
            .cogroup(_in_cells(asked).groupBy("block", "part")).applyInArrow(run, COUNTED))
