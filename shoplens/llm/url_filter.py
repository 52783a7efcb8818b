"""Allowing and blocking pages by address: prefix rules, then a list of hosts.

The list is held as a cascade of Bloom filters. The first level encodes the
listed keys; the next the unlisted keys that it takes for listed; the next the
listed keys that this one takes for unlisted; and so on, until none is left. As
the levels are built over every key of the corpus, a key of the corpus always
gets the right answer, at a few bits for each key and without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import stored
from shoplens.llm.words import mix

#: Keys of one cascade; a longer list is split over several by hash.
SHARD_KEYS = 200_000
#: Bytes of filters sent to every task at once; longer lists take several passes.
SENT_BYTES = 64 << 20


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of an address; both empty without ``://``."""
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))

    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(rules: Sequence[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits columns ``host``
    and ``path``: its host or a subdomain, and a path that starts with its own."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _slots(a: np.ndarray, b: np.ndarray, level: int, bits: int, hashes: int) -> np.ndarray:
    """The bits of each key at a level, one row for each hash function."""
    first, step = mix(a ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)), mix(b + np.uint64(level)) | np.uint64(1)
    return np.stack([(first + np.uint64(i) * step) % np.uint64(bits) for i in range(hashes)]).astype(np.int64)


def build_cascade(a: np.ndarray, b: np.ndarray, listed: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Levels ``(bits, hashes, data)`` for keys with hashes ``a`` and ``b``."""
    levels, inside, outside = [], np.flatnonzero(listed), np.flatnonzero(~listed)
    while len(inside):
        # The first level lets through about as many keys as it holds, later ones half.
        rate = min(0.5, 0.7 * len(inside) / max(1, len(outside))) if not levels else 0.5
        hashes = max(1, round(-np.log2(rate)))
        bits = int(np.ceil(len(inside) * hashes * 1.4427)) + 8
        field = np.zeros(bits, bool)
        field[_slots(a[inside], b[inside], len(levels), bits, hashes)] = True
        wrong = outside[field[_slots(a[outside], b[outside], len(levels), bits, hashes)].all(0)]
        levels.append((bits, hashes, np.packbits(field).tobytes()))
        inside, outside = wrong, inside
        if len(levels) > 200:
            raise ValueError("two keys share both hashes")
    return levels


def in_cascade(levels: list[tuple[int, int, bytes]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first level that lacks it decides."""
    answer, open_keys = np.full(len(a), len(levels) % 2 == 1), np.arange(len(a))
    for level, (bits, hashes, data) in enumerate(levels):
        slots = _slots(a[open_keys], b[open_keys], level, bits, hashes)
        has = (np.frombuffer(data, np.uint8)[slots >> 3] >> (7 - (slots & 7)) & 1).all(0).astype(bool)
        answer[open_keys[~has]] = level % 2 == 1
        open_keys = open_keys[has]
    return answer


def key_cascades(keys: DataFrame) -> tuple[DataFrame, int]:
    """``(shard, levels)`` and the number of shards, for ``keys(key, listed)``:
    every key of the corpus once."""
    shards = keys.count() // SHARD_KEYS + 1

    def build(table: pa.Table) -> pa.Table:
        a, b = (table.column(c).to_numpy().view(np.uint64) for c in ("a", "b"))
        levels = build_cascade(a, b, table.column("listed").to_numpy())
        kind = pa.list_(pa.struct([("bits", pa.int64()), ("hashes", pa.int32()), ("data", pa.binary())]))
        rows = [[dict(zip(("bits", "hashes", "data"), level)) for level in levels]]
        return pa.table({"shard": table.column("shard")[:1], "levels": pa.array(rows, kind)})

    hashed = keys.select(F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"), "listed")
    out = hashed.withColumn("shard", F.pmod("a", F.lit(shards))).groupBy("shard").applyInArrow(
        build, "shard long, levels array<struct<bits: long, hashes: int, data: binary>>")
    return stored(out, "url_cascades"), shards


def with_membership(rows: DataFrame, key: str, cascades: DataFrame, shards: int) -> DataFrame:
    """``rows`` with boolean ``listed``: whether ``key`` is on the list."""
    sizes = cascades.select("shard", F.aggregate("levels", F.lit(0), lambda s, x: s + F.length(x["data"])).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    passes = total // SENT_BYTES + 1
    names, out = rows.columns, rows.withColumns({"listed": F.lit(False), "_a": F.xxhash64(key), "_b": F.xxhash64(F.lit(1), key)})
    for turn in range(passes):
        some = {r["shard"]: [tuple(x) for x in r["levels"]] for r in cascades.where(F.col("shard") % passes == turn).toLocalIterator()}
        sent = rows.sparkSession.sparkContext.broadcast(some)

        def test(batches, sent=sent):
            for batch in batches:
                a, b = (batch.column(c).to_numpy().view(np.uint64) for c in ("_a", "_b"))
                listed = batch.column("listed").to_numpy(zero_copy_only=False).copy()
                shard = np.mod(a.view(np.int64), shards)
                for one in np.unique(shard).tolist():
                    if one in sent.value:
                        own = shard == one
                        listed[own] = in_cascade(sent.value[one], a[own], b[own])
                yield batch.set_column(batch.schema.get_field_index("listed"), "listed", pa.array(listed))

        out = out.mapInArrow(test, out.schema)
    return out.select(*names, "listed")


def judge_pages(pages: DataFrame, rules: Sequence[Rule], max_blocked: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    The longest fitting rule decides. Where none fits, the host does: hosts of
    which the rules block more than ``max_blocked`` of all pages are listed, and
    their other pages are blocked too. NULL addresses and addresses without a
    host have an empty host, which is never listed.
    """
    host, path = url_parts(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("found", matching_rule(rules)).select("page_id", "host", "path", "found.rule", "found.verdict"))
    blocked = F.avg(F.when(F.col("verdict") == "block", 1.0).otherwise(0.0))
    keys = stored(judged.groupBy(F.col("host").alias("key")).agg(((F.col("key") != "") & (blocked > max_blocked)).alias("listed")), "url_keys")
    out = with_membership(judged, "host", *key_cascades(keys))
    return out.select("page_id", "host", "path", "rule", F.coalesce(
        "verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
