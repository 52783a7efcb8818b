"""Near-duplicate vectors and the address filter against brute force."""

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import url_filter, vector_dedup


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    values = np.concatenate([base, base[:40] + rng.normal(scale=0.25, size=(40, 16)), base[:5] * 7, np.repeat(base[:1], 9, 0)])
    rows = [(i, v.tolist(), i % 3 if i < 60 else (i - 60) % 3 if i < 100 else None if i == 104 else (i - 100) % 3) for i, v in enumerate(values)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] + [1.0] * 15, 1), (203, [None] + [1.0] * 15, 1), (204, [1.0] * 4, 1), (205, [], 1)]
    unit = values / np.linalg.norm(values, axis=1)[:, None]
    label = [r[2] for r in rows]
    links = {i: {j for j in range(len(rows)) if i != j and label[i] is not None and label[i] == label[j] and unit[i] @ unit[j] >= 0.93} for i in range(len(rows))}

    def lowest(i):
        seen, new = {i}, {i}
        while new:
            new = set().union(*(links[x] for x in new)) - seen
            seen |= new
        return min(seen)

    data = spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_vectors(data).collect()}
    want = {i: (len(links[i]), lowest(i), lowest(i) == i) for i in range(len(rows))}
    assert got == want | {i: (0, i, True) for i, *_ in odd} and sum(n for n, *_ in got.values()) > 20
    assert vector_dedup.near_vectors(data.limit(0)).count() == 0


def test_cascade_answers_every_key_of_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SHARD_KEYS", 4_000)
    keys = spark.range(20_000).select(F.concat(F.lit("host"), F.col("id")).alias("key"), (F.col("id") % 41 == 0).alias("listed"))
    tested = url_filter.with_membership(keys.withColumnRenamed("listed", "want"), "key", *url_filter.key_cascades(keys))
    assert tested.where("listed != want").isEmpty() and tested.where("listed").count() == 488


def test_longest_rule_wins(spark):
    rules = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "example.com", "/en/"), url_filter.Rule("allow", "www.example.com", "/en/")]
    pages = {"http://A.Example.com/en/1?x=/fr/": ("a.example.com", "/en/1", "example.com/en/", "block"),
             "https://www.example.com/en/#top": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"), "http://b.org": ("b.org", "", None, "allow"),
             "nothing": ("", "", None, "allow"), None: ("", "", None, "allow")}
    data = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    got = {r.page_id: r[1:] for r in url_filter.judge_pages(data, rules).collect()}
    assert got == dict(enumerate(pages.values()))
    assert url_filter.judge_pages(data.limit(0), rules).count() == 0
