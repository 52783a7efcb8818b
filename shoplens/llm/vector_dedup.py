"""Near-duplicate vectors by product quantisation.

Unit vectors are dealt to the lists of coarse centroids; what is left of each
after its centroid is stored as one code per subspace. A vector is compared with
the stored codes of its own list and of every list that can hold a neighbour:
one whose border lies within the link distance. Distances come from a table of
the vector's distances to all codes. As each code's own error is known, the
triangle inequality says which pairs may link, and only these are compared
exactly. So the codes save work but lose no link. Equal vectors are compared as
one, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.graph import connected_components, roots
from shoplens.llm.tables import stored

#: Vectors that fit the centroids and codes, and the most of one list or of its
#: visitors that one task compares at a time.
SAMPLE, BLOCK = 16_384, 2_048


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Up to ``k`` centroids, starting from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        own = np.argmax(points @ centres.T - (centres**2).sum(1) / 2, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        size = np.bincount(own, minlength=len(centres))
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


class Codebook:
    """Coarse centroids and subspace codes, fitted on unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, parts: int = 8, codes: int = 256):
        self.centres = k_means(sample, lists)
        rest = sample - self.centres[self.nearest(sample)]
        self.cuts = np.linspace(0, sample.shape[1], min(parts, sample.shape[1]) + 1).astype(int)
        self.codes = [k_means(rest[:, a:b], codes) for a, b in zip(self.cuts, self.cuts[1:])]

    def nearest(self, unit: np.ndarray) -> np.ndarray:
        return np.argmax(unit @ self.centres.T - (self.centres**2).sum(1) / 2, axis=1)

    def encode(self, unit: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each vector and the distance between it and what they stand for."""
        rest, code, error = unit - self.centres[cell], [], 0
        for (a, b), book in zip(zip(self.cuts, self.cuts[1:]), self.codes):
            code.append(np.argmax(rest[:, a:b] @ book.T - (book**2).sum(1) / 2, axis=1))
            error = error + ((rest[:, a:b] - book[code[-1]]) ** 2).sum(1)
        return np.stack(code, 1).astype(np.uint8), np.sqrt(error)

    def reachable(self, unit: np.ndarray, cell: np.ndarray, distance: float) -> np.ndarray:
        """Which lists can hold a vector within ``distance``: those whose border
        with the vector's own list is no farther away."""
        score = ((self.centres**2).sum(1) - 2 * unit @ self.centres.T)
        gap = np.sqrt(((self.centres[cell][:, None] - self.centres[None]) ** 2).sum(2))
        return score - score[np.arange(len(unit)), cell][:, None] <= 2 * gap * distance + 1e-9

    def distances(self, unit: np.ndarray, cell: int, code: np.ndarray) -> np.ndarray:
        """From each vector to each code of a list, added up from lookup tables."""
        rest, total = unit - self.centres[cell], np.zeros((len(unit), len(code)), np.float32)
        for i, ((a, b), book) in enumerate(zip(zip(self.cuts, self.cuts[1:]), self.codes)):
            table = (rest[:, a:b] ** 2).sum(1)[:, None] + (book**2).sum(1) - 2 * rest[:, a:b] @ book.T
            total += table.astype(np.float32)[:, code[:, i]]
        return np.sqrt(np.maximum(total, 0))


def _units(column: pa.Array) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    values = values / np.abs(values).max(1, keepdims=True)  # squares of very small or large values stay finite
    return values / np.sqrt((values**2).sum(1, keepdims=True))


def near_vectors(vectors: DataFrame, cosine: float = 0.93, sample: int = SAMPLE) -> DataFrame:
    """One row per ``vec_id``: ``vec_id, n_links, component_id, kept``.

    Vectors of ``vectors(vec_id, embedding, label)`` link when their labels are
    equal and not NULL and their cosine is at least ``cosine``. Vectors that are
    NULL, empty, zero or hold NULL or non-finite values link with nothing, and
    neither do vectors of different lengths. Of rows that repeat an id, the first
    by label and values counts. A row without an id has no component.
    """
    spark = vectors.sparkSession
    values = F.transform("embedding", lambda x: x.cast("double"))
    rows = stored(vectors.select(F.col("vec_id").cast("long"), F.struct("label", values.alias("embedding")).alias("v"))
                  .groupBy("vec_id").agg(F.min("v").alias("v")).select("vec_id", "v.*"), "vectors")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine & F.exists("embedding", lambda x: x != 0))
    # Vectors with equal label and values, by two independent hashes.
    keyed = usable.select("vec_id", F.xxhash64("label", "embedding").alias("k1"), F.xxhash64(F.lit(1), "label", "embedding").alias("k2"))
    equal = stored(keyed.groupBy("k1", "k2").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "equal_vectors")
    different = stored(usable.join(equal.select("vec_id", "copies"), "vec_id"), "different_vectors")
    links = None
    for (dim, n) in different.groupBy(F.size("embedding").alias("dim")).count().collect():
        same = different.where(F.size("embedding") == dim)
        chosen = same.orderBy(F.xxhash64("vec_id")).limit(sample).select("embedding").toArrow()
        book = spark.sparkContext.broadcast(Codebook(_units(chosen.column(0)), lists=max(4, min(256, n // 20_000))))
        found = _links(same, book, cosine)
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    links = stored(links, "vector_links")
    number = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    component = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "vec_id")
    found = (equal.join(number, "vec_id", "left").join(component, "vec_id", "left")
             .select("k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component_id", "vec_id").alias("component_id")))
    own = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id").join(keyed.join(found, ["k1", "k2"]), "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
                    F.coalesce(F.col("vec_id") == own, F.lit(False)).alias("kept")))


def _links(vectors: DataFrame, book, cosine: float) -> DataFrame:
    """``(vec_id, n, root)``: links of each vector found in one pair of blocks,
    counting the ``copies`` of the other, and the smallest vector they reach."""
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-6

    def deal(batches):
        for rows in batches:
            if len(rows):
                unit = _units(rows.column("embedding"))
                cell = book.value.nearest(unit)
                lists = book.value.reachable(unit, cell, reach)
                visits = [np.flatnonzero(x[c:]) + c for x, c in zip(lists, cell)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("copies"), rows.column("label").cast(pa.string()), pa.array(cell, pa.int32()),
                     pa.array(visits, pa.list_(pa.int32())), pa.array([x.tobytes() for x in unit], pa.binary())],
                    ["vec_id", "copies", "label", "cell", "visits", "unit"])

    dealt = stored(vectors.select("vec_id", "copies", F.col("label").cast("string").alias("label"), "embedding").mapInArrow(
        deal, "vec_id long, copies long, label string, cell int, visits array<int>, unit binary"), "vector_lists")
    members = dealt.select("vec_id", "copies", "label", F.col("cell").alias("list"), "unit", F.lit(False).alias("visitor"), F.lit(True).alias("home"))
    visits = dealt.select("vec_id", "copies", "label", F.explode("visits").alias("list"), "unit", F.lit(True).alias("visitor"),
                          (F.col("list") == F.col("cell")).alias("home"))
    met = members.union(visits)
    sizes = met.groupBy("label", "list").agg(*[
        F.ceil(F.count_if(F.col("visitor") == who) / BLOCK).cast("int").alias(name) for who, name in ((False, "blocks"), (True, "turns"))])
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("visitor"), F.col("turns")).otherwise(F.col("blocks"))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("visitor"), F.col("blocks")).otherwise(F.col("turns")) - 1))
    met = (met.join(sizes.where("blocks > 0"), ["label", "list"]).withColumn("own", own).withColumn("other", other)
           .withColumn("pair", F.when(F.col("visitor"), F.struct(F.col("other").alias("a"), F.col("own").alias("b")))
                       .otherwise(F.struct(F.col("own").alias("a"), F.col("other").alias("b")))))

    def compare(table: pa.Table) -> pa.Table:
        visitor, home = (table.column(c).to_numpy() for c in ("visitor", "home"))
        ids, copies = (table.column(c).to_numpy() for c in ("vec_id", "copies"))
        unit = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(len(ids), -1)
        cell = table.column("list")[0].as_py()
        visitors, held = np.flatnonzero(visitor), np.flatnonzero(~visitor)
        code, error = book.value.encode(unit[held], np.full(len(held), cell))
        links = [np.zeros((0, 2), int)]
        for at in range(0, len(visitors) if len(held) else 0, 256):
            some = visitors[at:at + 256]
            i, j = np.nonzero(book.value.distances(unit[some], cell, code) <= error + reach + 1e-3)
            pairs = np.stack([some[i], held[j]], 1)
            # Two vectors of one list visit each other: the smaller id counts.
            pairs = pairs[~home[pairs[:, 0]] | (ids[pairs[:, 0]] < ids[pairs[:, 1]])]
            for k in range(0, len(pairs), 65_536):
                part = pairs[k:k + 65_536]
                links.append(part[np.einsum("ij,ij->i", unit[part[:, 0]], unit[part[:, 1]]) >= cosine])
        i, j = np.concatenate(links).T
        n = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root = ids[roots(len(ids), i, j)]
        return pa.table({"vec_id": ids[n > 0], "n": n[n > 0].astype(np.int64), "root": root[n > 0]})

    return (met.select("label", "list", "pair", "vec_id", "copies", "unit", "visitor", "home").groupBy("label", "list", "pair")
            .applyInArrow(compare, "vec_id long, n long, root long"))
