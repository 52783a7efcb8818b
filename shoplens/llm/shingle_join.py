"""Near copies of texts: an exact similarity join on word n-grams.

Two documents link when the Jaccard similarity of their sets of word n-grams is
at least ``percent``. Under any fixed order of all n-grams, two such sets share
an n-gram among the first few of each (the prefix), so each order gives a filter
that loses no pair. Several orders are used, and a pair must pass all:

1. by hash, for one document of each set: one that shares too few prefix n-grams with any
   other document has no partner, and leaves before its text is touched again;
2. rare n-grams first, ties by hash: pairs that share a prefix n-gram;
3. rare n-grams first, ties by another hash: those pairs must share one here too.

Pairs that pass are compared exactly. Equal sets are joined once, by a common
representative. Large families of near copies are first linked to their most
typical members, so that only documents of different families are left to compare;
that happens in blocks, which return links and not pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.graph import connected_components, roots
from shoplens.llm.tables import stored
from shoplens.llm.words import free_memory, mix, sequence_hashes, text_chunks, word_hashes

#: Bytes of text whose prefix n-grams one task compares in the first filter.
RANGE_BYTES = 1 << 24
#: Bits of the bitmap of ids that tells a scan which texts to look at. Its size
#: is fixed; with more ids than it can tell apart, more rows reach the exact join.
ID_BITS = 1 << 26
#: Documents of a cluster in each of the two blocks that one task compares.
CLUSTER_BLOCK = 1024


def _sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text with fewer than
    ``n`` words has its whole word sequence as the only one."""
    words, counts = word_hashes(texts)
    runs = sequence_hashes(words, n) + np.uint64(n)
    at = 0
    for count in counts.tolist():
        own = words[at:at + count]
        grams = runs[at:at + count - n + 1] if count >= n else sequence_hashes(own, count) + np.uint64(count) if count else own
        at += count
        grams = np.sort(grams)
        yield grams[np.concatenate(([True], grams[1:] != grams[:-1]))] if len(grams) else grams


def set_facts(docs: DataFrame, words: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, print_a, print_b)``: the size of each document's
    set and a 128-bit fingerprint that equal sets share."""

    def facts(batches):
        for rows, texts in text_chunks(batches):
            sets = list(_sets(texts, words))
            n = np.array([len(grams) for grams in sets], np.int64)
            grams, start = np.concatenate([np.zeros(0, np.uint64), *sets]), (np.cumsum(n) - n)[n > 0]
            a, b = np.zeros((2, len(n)), np.uint64)
            if len(start):
                a[n > 0] = np.bitwise_xor.reduceat(mix(grams), start)
                b[n > 0] = np.add.reduceat(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), start)
            prints = [pa.array(x.view(np.int64)) for x in (a, b)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(n, pa.int64()), *prints],
                                             ["doc_id", "n_shingles", "print_a", "print_b"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(facts, "doc_id long, n_shingles long, print_a long, print_b long"))


def id_bitmap(ids: DataFrame) -> np.ndarray:
    """A bitmap of hashed ``doc_id``, as bytes."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS)) + 1  # Spark numbers the bits from 1
    parts = ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(ID_BITS // 8 + 4096, np.uint8)
    for row in parts.toLocalIterator():
        at = (row["bucket"] - 1) * 4096
        out[at:at + 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def _texts_of(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, Callable]:
    """``docs`` with the place of each id in a bitmap, and a function that keeps the
    rows of its Arrow batches whose id is in ``ids``, with a few others. Texts are
    not shuffled for it."""
    bits = docs.sparkSession.sparkContext.broadcast(id_bitmap(ids))

    def wanted(batches):
        for rows in batches:
            slot = rows.column("slot").to_numpy()
            yield rows.filter(pa.array((bits.value[slot >> 3] >> (slot & 7) & 1).astype(bool)))

    return docs.where("doc_id is not null").withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))), wanted


def shared_prefixes(table: pa.Table, ranges: int) -> pa.Table:
    """How many prefix n-grams of one range of hashes each document shares with
    others, dealt into ``ranges`` groups by document. Blocks are unpacked one by
    one into their place, as several tasks do this beside each other."""
    blocks = list(zip(*(table.column(c) for c in ("steps", "owners", "ids", "needs"))))
    size = sum(len(own.as_buffer()) // 2 for _, own, _, _ in blocks)
    key, owner = np.empty(size, np.uint64), np.empty(size, np.int32)
    ids, needs, at, end = [], [], 0, 0
    for steps, own, doc, need in blocks:
        own = np.frombuffer(own.as_buffer(), np.uint16)
        start, end = end, end + len(own)
        key[start:end].view(np.uint8).reshape(-1, 8)[:] = np.frombuffer(steps.as_buffer(), np.uint8).reshape(8, -1).T
        np.cumsum(key[start:end], out=key[start:end])
        owner[start:end] = own
        owner[start:end] += at
        ids.append(np.frombuffer(doc.as_buffer(), np.int64))
        needs.append(np.frombuffer(need.as_buffer(), np.int32))
        at += len(ids[-1])
    order = np.argsort(key)
    owner = owner[order]
    key = key[order]
    del order
    same = key[1:] == key[:-1]
    del key
    found = np.bincount(owner[np.concatenate(([False], same)) | np.concatenate((same, [False]))], minlength=at)
    del owner, same
    doc, need = np.concatenate(ids), np.concatenate(needs)
    group = (mix(doc.view(np.uint64)) % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    order = order[found[order] > 0]
    cuts = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1)).tolist()
    rows = [(int(group[own[0]]), doc[own].tobytes(), need[own].tobytes(), found[own].astype(np.int32).tobytes())
            for own in (order[a:b] for a, b in zip(cuts, cuts[1:]))]
    free_memory()
    return pa.table([pa.array([r[i] for r in rows], pa.binary() if i else pa.int64()) for i in range(4)], ["part", "ids", "needs", "found"])


def with_possible_partner(docs: DataFrame, ids: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Ids of the documents that pass the first filter, among those in ``ids``.
    These should leave out repeated texts, which would all be partners.

    The prefix of a set of ``n`` holds its smallest hashes: the ``n - t*n`` that
    a partner may lack, and a fifth of ``n`` more. A partner's prefix then holds
    ``t`` fifths of ``n`` of them at least. Hashes travel in sorted blocks, one
    for each range of hashes, as differences laid out byte by byte, which the
    shuffle's compression shortens.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    width = np.uint64(2**64 // ranges + 1) if ranges > 1 else None
    slotted, wanted = _texts_of(docs.select(F.col("doc_id").cast("long"), "text"), ids)

    def emit(batches):
        for rows, texts in text_chunks(wanted(batches)):
            ids = rows.column("doc_id")
            keep, keys, owners, needs = [], [], [], []
            for doc_id, grams in zip(ids.to_pylist(), _sets(texts, words)):
                if not len(grams):
                    continue
                n = len(grams)
                prefix = grams[: n + (percent * n) // -100 + n // 5 + 1]
                keys.append(prefix)
                owners.append(np.full(len(prefix), len(keep), np.uint16))
                keep.append(doc_id)
                needs.append(max(1, n // 5 * percent // 100))
            if not keep:
                continue
            key, owner = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(key)
            key, owner = key[order], owner[order]
            part = (key // width).astype(np.int64) if width else np.zeros(len(key), np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
            out = []
            for a, b in zip(cuts, cuts[1:]):
                used, local = np.unique(owner[a:b], return_inverse=True)
                steps = np.diff(key[a:b], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
                out.append((int(part[a]), steps.T.tobytes(), local.astype(np.uint16).tobytes(),
                            np.array(keep, np.int64)[used].tobytes(), np.array(needs, np.int32)[used].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), [pa.int64(), *[pa.binary()] * 4])],
                ["part", "steps", "owners", "ids", "needs"])

    def passing(table: pa.Table) -> pa.Table:
        ids, needs, found = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
                             for c, kind in (("ids", np.int64), ("needs", np.int32), ("found", np.int32)))
        doc, first, where = np.unique(ids, return_index=True, return_inverse=True)
        return pa.table({"doc_id": doc[np.bincount(where, found) >= needs[first]]})

    blocks = slotted.mapInArrow(
        emit, "part long, steps binary, owners binary, ids binary, needs binary")
    return (blocks.groupBy("part").applyInArrow(lambda table: shared_prefixes(table, ranges), "part long, ids binary, needs binary, found binary")
            .groupBy("part").applyInArrow(passing, "doc_id long"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that share a prefix n-gram in the third order and whose
    sets are similar enough, compared exactly."""
    left, right = (sets.select(F.col("doc_id").alias(side), F.struct("n", "shared", "other_prefix").alias(f"set_{side}")) for side in "ab")
    both = F.size(F.array_intersect("set_a.shared", "set_b.shared"))
    return (pairs.join(left, "a").join(right, "b").where(F.arrays_overlap("set_a.other_prefix", "set_b.other_prefix"))
            .where((100 + percent) * both >= percent * (F.col("set_a.n") + F.col("set_b.n"))).select("a", "b"))


def common(grams: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many n-grams each two of ``n`` sets share. N-grams of many sets are
    counted by a matrix product, the others by walking along their owners."""
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    _, where, size = np.unique(grams, return_inverse=True, return_counts=True)
    total = np.zeros((n, n), np.float32)
    often = size > 64
    column = (np.cumsum(often) - 1)[where]
    for at in range(0, int(often.sum()), 4096):
        some = often[where] & (column >= at) & (column < at + 4096)
        member = np.zeros((n, min(4096, int(often.sum()) - at)), np.float32)
        member[owner[some], column[some] - at] = 1
        total += member @ member.T
    few = ~often[where] & (size[where] > 1)
    gram, own = where[few], owner[few].astype(np.int64)
    for step in range(1, int(size[~often].max(initial=1))):
        same = gram[step:] == gram[:-step]
        pair = np.bincount(own[:-step][same] * n + own[step:][same], minlength=n * n).reshape(n, n)
        total += pair + pair.T
    return total


def _linked_in_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the families of ``sets(doc_id, n, shared, prefix,
    other_prefix, family)``.

    Families that share a prefix n-gram form a cluster. Two documents of a cluster
    are compared if they also share one in the third order. A task compares two
    blocks of a cluster at once and returns a link or two for each document.
    """
    member = sets.select("family", F.explode("prefix").alias("gram")).distinct()
    lowest = member.groupBy("gram").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
    near = member.join(lowest, "gram").where("family != low").select(F.col("family").alias("a"), F.col("low").alias("b")).distinct()
    cluster = connected_components(near).select(F.col("id").alias("family"), F.col("component_id").alias("cluster"))
    rows = stored(sets.join(cluster, "family").select("cluster", "family", "doc_id", "n", "shared", "other_prefix"), "text_clusters")
    sizes = rows.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / CLUSTER_BLOCK).cast("int").alias("blocks"))
    dealt = rows.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "pair", F.struct(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))).drop("own", "other", "blocks")

    def compare(table: pa.Table) -> pa.Table:
        ids, n, family = (table.column(c).to_numpy() for c in ("doc_id", "n", "family"))
        at_least_one, both = (common(lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy())), len(ids))
                              for lists in (table.column(c).combine_chunks() for c in ("other_prefix", "shared")))
        close = (100 + percent) * both >= percent * (n[:, None] + n[None])
        i, j = np.nonzero(np.triu(close & (at_least_one > 0) & (family[:, None] != family[None]), 1))
        root = roots(len(ids), i, j)
        new = root != np.arange(len(ids))
        return pa.table({"a": ids[new], "b": ids[root[new]]})

    return dealt.groupBy("cluster", "pair").applyInArrow(compare, "a long, b long")


def _prefix(order: Column) -> Column:
    """The first n-grams of a document in a rare-first order with ties by
    ``order``; those that no other document has come first and are left out."""
    ranked = F.sort_array(F.transform("grams", lambda g: F.struct(g["df"], order(g["gram"]).alias("rank"), g["gram"].alias("gram"))))
    return F.transform(F.slice(ranked, 1, F.col("length")), lambda g: g["gram"])


def similar_text_components(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_shingles,
    component_id``, the smallest id that links reach.

    NULL and empty texts have no n-grams and link with nothing. Rows that repeat
    an id share its component. A row without an id has none either.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    facts = stored(set_facts(docs, words), "text_sets")
    alike = facts.where("n_shingles > 0 and doc_id is not null").groupBy("print_a", "print_b", "n_shingles")
    first = stored(alike.agg(F.min("doc_id").alias("first")), "text_classes")
    single_texts = first.select(F.col("first").alias("doc_id")).distinct()
    candidates = with_possible_partner(docs, single_texts, words, percent).join(single_texts, "doc_id", "left_semi")
    candidates = stored(candidates, "text_candidates")
    slotted, wanted = _texts_of(docs, candidates)

    def grams(batches):
        for rows, texts in text_chunks(wanted(batches)):
            sets = [x.view(np.int64) for x in _sets(texts, words)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["doc_id", "grams"])

    # An id that stands on several texts is compared by one of them.
    own = stored(slotted.mapInArrow(grams, "doc_id long, grams array<long>").join(candidates, "doc_id", "left_semi")
                 .groupBy("doc_id").agg(F.first("grams").alias("grams")), "text_grams")
    single = own.select("doc_id", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    counts = single.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    ranked = (single.join(counts, "gram").groupBy("doc_id", "n")
              .agg(F.collect_list(F.struct("df", "gram")).alias("grams"))
              .withColumn("length", F.size("grams") - F.ceil(F.col("n") * percent / 100).cast("int") + 1)
              .where("length > 0"))
    sets = stored(ranked.select(
        "doc_id", "n", F.transform("grams", lambda g: g["gram"]).alias("shared"),
        _prefix(lambda g: g).alias("prefix"), _prefix(lambda g: F.xxhash64(g)).alias("other_prefix"),
        (F.aggregate("grams", F.lit(0.0), lambda s, g: s + F.log2(g["df"])) / F.col("n")).alias("typical")), "text_prefixes")

    # Families: each document with the most typical one that shares its smallest n-gram.
    lowest = F.array(*[F.array_min(F.transform("shared", lambda g, i=i: F.xxhash64(g, F.lit(i)))) for i in range(4)])
    keyed = sets.select("doc_id", "typical", F.posexplode(lowest).alias("order", "key"))
    leaders = keyed.groupBy("order", "key").agg(F.max(F.struct("typical", (-F.col("doc_id")).alias("id"))).alias("top"))
    to_leader = (keyed.join(leaders, ["order", "key"]).select(F.col("doc_id").alias("a"), (-F.col("top.id")).alias("b"))
                 .where("a != b").distinct())
    family = stored(connected_components(_linked(to_leader, sets, percent)), "text_families")

    # What is left: links between families.
    sets = sets.join(family.select(F.col("id").alias("doc_id"), "component_id"), "doc_id", "left").withColumn(
        "family", F.coalesce("component_id", "doc_id"))
    links = _linked_in_clusters(sets, percent).union(family.select("id", "component_id"))
    joined = connected_components(links)

    root = (first.join(joined, first["first"] == joined["id"], "left")
            .select("print_a", "print_b", "n_shingles", F.coalesce("component_id", "first").alias("component_id")))
    return (facts.join(root, ["print_a", "print_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the
    smallest id. Rows that repeat both id and text count once; rows without an
    id stay."""
    groups = similar_text_components(docs, words, percent)
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = stored(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    left = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return left
    again = left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(again)
