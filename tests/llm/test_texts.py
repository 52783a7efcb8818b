"""Operations on documents, compared with plain Python on small made-up texts."""

import datetime as dt
import json
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import boilerplate, interpolation, licenses, mixing, packing, pseudonyms, quality, shingle_join, tables, tokens
from shoplens.llm.graph import connected_components
from shoplens.llm.tables import stored_position
from shoplens.llm.words import word_hashes

DOC = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: originals, copies with changed words, repeated rows,
    NULL and empty texts, one very long text and one long word."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeiknorst", k=rng.randint(2, 7))) for _ in range(900)]
    texts = []
    for _ in range(60):
        text = [rng.choice(words) for _ in range(rng.randint(1, 160))]
        texts.append(text)
        for _ in range(rng.choice([0, 0, 1, 4])):
            copy = list(text)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
    texts = [" ".join(t) for t in texts] + [None, "", " \n\t", " ".join(rng.choices(words, k=30_000)), "x" * 300_000, "One\ntwo"]
    out = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", None]), len(t or "")) for i, t in enumerate(texts)]
    return [*out, out[0], (None, "no id " * 5, "en", "b", 30)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC).repartition(3).cache()


def words_of(text):
    return (text or "").encode().lower().split()


def test_word_hashes_tell_words_apart():
    texts = [b"A b\x0bc  a", b"", b"\n", b"z" * 600_000 + b" B"]
    hashes, counts = word_hashes(texts)
    words = [w for t in texts for w in t.lower().split()]
    assert counts.tolist() == [4, 0, 0, 2]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_similar_texts_match_all_pairs(spark, docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        w = words_of(text)
        if doc_id is not None:
            sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = shingle_join.similar_text_components(docs).collect()
    assert Counter(tuple(r) for r in got if r.doc_id is not None) == Counter((i, len(sets[i]), root[i]) for i, *_ in rows if i is not None)
    kept = shingle_join.one_of_each(docs)
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*set(root.values()), None])
    assert kept.columns == docs.columns


def test_exact_copies_are_compared_with_nothing(spark, monkeypatch):
    counts = {}

    def stored(df, name):
        counts[name] = df.count()
        return tables.stored(df, name)

    monkeypatch.setattr(shingle_join, "stored", stored)
    texts = [" ".join(f"w{i}n{j}" for j in range(30)) for i in range(20)]
    docs = spark.createDataFrame([(i, texts[i % 20]) for i in range(60)], "doc_id long, text string")
    got = shingle_join.similar_text_components(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 20 for i in range(60)}
    assert counts["text_candidates"] == 0


def test_shared_prefixes_need_little_memory():
    rng, blocks, every = np.random.default_rng(4), [], []
    for i in range(50):
        key, owner = np.sort(rng.integers(0, 1 << 22, 20000).astype(np.uint64)), rng.integers(0, 2000, 20000).astype(np.uint16)
        steps = np.diff(key, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
        blocks.append((steps.tobytes(), owner.tobytes(), np.arange(2000 * i, 2000 * i + 2000).tobytes(), np.ones(2000, np.int32).tobytes()))
        every += zip(key.tolist(), (owner.astype(int) + 2000 * i).tolist())
    table = pa.table([pa.array(x, pa.binary()) for x in zip(*blocks)], ["steps", "owners", "ids", "needs"])
    tracemalloc.start()
    got = shingle_join.shared_prefixes(table, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    often = Counter(key for key, _ in every)
    want = Counter(doc for key, doc in every if often[key] > 1)
    ids, found = (np.frombuffer(b"".join(got.column(c).to_pylist()), kind).tolist() for c, kind in (("ids", np.int64), ("found", np.int32)))
    assert dict(zip(ids, found)) == want and len(ids) == len(want)
    assert peak < 36 * len(every)


def test_packing_follows_the_mix(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_PIECES", 1500)
    rng = random.Random(8)
    # Made-up texts: b is every other one until it ends, and has the longer texts.
    rows = [(i, "word " * rng.randint(1, 90 if i % 2 or i > 7000 else 45), None, "b" if i % 2 and i < 7000 else "a", 1) for i in range(14_000)]
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, DOC).repartition(28).sort("doc_id").write.parquet(path)
    docs = spark.read.parquet(path).withColumn("position", stored_position())
    assert [r.doc_id for r in docs.orderBy("position").collect()] == list(range(14_000))
    packed, plain = packing.pack_documents(docs, size=128).cache(), packing.pack_documents(docs.drop("position"), size=128)
    used, least = (df.select("sequence_id").distinct().count() for df in (packed, plain))
    assert used <= least + 10
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 128").isEmpty()
    own = F.sum(F.when(F.col("source") == "b", F.col("length")).otherwise(0))
    places = packed.join(docs, "doc_id").groupBy("sequence_id").agg(own, F.sum("length")).orderBy("sequence_id").collect()
    assert [r.sequence_id for r in places] == list(range(used))
    half = next(i for i in range(used) if sum(r[2] for r in places[:i]) > sum(len(r[1].split()) + 1 for r in rows[:7000]))
    for at in range(0, used - 200, 100):
        share = sum(r[1] for r in places[at:at + 200]) / sum(r[2] for r in places[at:at + 200])
        if at + 200 < 0.7 * half:
            assert share == pytest.approx(2 / 3, abs=0.08), at
        elif at > 1.3 * half:
            assert share == 0, at


def test_packing_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(tokens.vocabulary())
    want = Counter((i, tuple(own.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t, *_ in rows)
    pieces = packing.pack_documents(docs, size=64).collect()
    assert all(1 <= p.length <= 64 for p in pieces)
    places = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for place in places.values():
        assert [o for o, _ in sorted(place)] == np.cumsum([0, *[n for _, n in sorted(place)]])[:-1].tolist()
        assert sum(n for _, n in place) <= 64
    got, repeated = {}, {rows[0][0]}
    for p in sorted(pieces, key=lambda p: (p.doc_id is not None, p.doc_id or 0, p.piece)):
        got.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert all(tuple(got[i]) == ids for i, ids in want if i not in repeated)
    assert len(places) <= math.ceil(sum(p.length for p in pieces) / 64) + 1


def test_special_tokens_in_texts_keep_their_ids():
    from tokenizers import Tokenizer

    spec = tokens.vocabulary()
    other = json.dumps(json.loads(spec) | {"normalizer": {"type": "NFC"}})  # not for the fast way
    for text in ("One text.<|endoftext|>\n Another <|endoftext|> one", "<|endoftext|><|endoftext|>", "<|endoftext |>", ""):
        want = Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids
        assert tokens.encoder(spec)(text).tolist() == tokens.encoder(other)(text).tolist() == want
        assert want.count(50256) == text.count("<|endoftext|>")


def test_fullest_combination_matches_search():
    rng = random.Random(1)
    for _ in range(60):
        counts = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(rng.randint(1, 7))}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, 41)
        assert sum(chosen) == max(s for s in sums if s <= 41) and not Counter(chosen) - Counter(counts)


def test_scores_follow_counts(docs, rows):
    held = {i for i, *_ in rows if i is not None and zlib.crc32(str(i).encode()) % 5 == 1}
    count = Counter(w for i, t, *_ in rows if i not in held for w in [*words_of(t), None])
    n, types = sum(count.values()), len(count)
    got = interpolation.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1).collect()
    assert len(got) == len(rows)
    texts = {i: [*words_of(t), None] for i, t, *_ in rows}
    for r in got:
        own = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(own), sum(count[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.5) / (n + 0.5 * (types + 1))) for w in own))
        assert r.score < 0


def test_held_out_texts_gain_from_word_pairs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = interpolation.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1).where("held_out")
    assert held.agg(F.sum("score") > F.sum("base_score")).first()[0]


def test_quality_counts_and_bands(spark, docs, rows):
    texts = {i: t or "" for i, t, *_ in rows}
    for r in quality.judge_quality(docs).collect():
        text = texts[r.doc_id]
        words = re.findall("[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words)) and not (r.base_failed and r.kept)
    kept = quality.judge_quality(docs).where("kept").select("doc_id").collect()
    assert Counter(quality.good_documents(docs).select("doc_id").collect()) == Counter(kept)


def test_letter_model_knows_every_sequence(spark):
    rng = random.Random(3)
    rows = [("".join(map(chr, rng.choices(range(33, 127), k=100_000))), lang) for lang in ["en", "de"] * 15]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    grams = np.unique(quality.gram_codes([t.encode() for t, _ in rows], [x for _, x in rows]))
    model = quality.letter_model(docs, part_grams=500_000)
    assert len(model) > 1 and sum(len(part.value[0]) for part in model) == len(grams) > 1 << 21
    assert np.array_equal(np.sort(np.concatenate([part.value[0] for part in model])), grams)
    bits = quality.gram_bits(grams, model)
    assert np.isfinite(bits).all() and np.array_equal(bits, quality.gram_bits(grams, model))


def test_quality_keeps_clean_documents(spark, sf001):
    verdicts = quality.judge_quality(spark.read.parquet(f"{sf001}/documents.parquet")).where("not base_failed")
    share = verdicts.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    share = dict(share.collect())
    assert share[1] > 0.95 and share[0] < share[1] - 0.1


def test_boilerplate_goes_and_copies_stay(spark):
    menu, rows = "Home | About | Contact", []
    for i in range(12):
        rows.append((i, f"{menu}\nA text of its own, number {i}, long enough.\n  {menu} ", None, f"site{i}", 1))
        rows.append((100 + i, "The same page on every site", None, f"site{i}", 1))
    rows += [(200, None, None, None, 1), (201, "", None, "site1", 1), (202, "Seen twice\nmore words here", None, "site1", 1)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in boilerplate.remove_boilerplate(spark.createDataFrame(rows, DOC), max_share=0.6).collect()}
    assert got[3] == ("A text of its own, number 3, long enough.", 2)
    assert got[104] == ("The same page on every site", 0)
    assert (got[200], got[201], got[202][1]) == ((None, 0), ("", 0), 0)


def test_mix_deviates_by_less_than_a_block(spark):
    weights = {"a": 5, "b": 3, "c": 2}
    rows = [(i, "x" * 10, None, s, 10) for i, s in enumerate("a" * 300 + "b" * 180 + "c" * 200)]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOC), weights, block_size=10).collect()
    order = [r.source for r in sorted(got, key=lambda r: r.position)]
    assert sorted(r.position for r in got) == list(range(len(rows)))
    for upto in range(1, 601):  # until a and b run out together
        assert all(abs(order[:upto].count(s) - upto * w / 10) < 1 for s, w in weights.items())


def test_mixed_corpus_keeps_every_row(spark, docs):
    assert Counter(mixing.mixed_corpus(docs, block_size=500).collect()) == Counter(docs.collect())


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data: a test card number, an address, a date, a phone number.
    text = "Card 4111 1111 1111 1111, from 10.1.2.3 on 2024-02-29, call +1 (212) 555-0100 or ann@mail.example.com."
    left = "Not valid: 4111111111111112, 300.1.2.3, 2024-13-01"
    rows = [(1, text), (2, text), (3, left), (4, None), (5, "")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert got[1].text == got[2].text and got[1].replaced == 5
    shape = r"Card \d{4} \d{4} \d{4} \d{4}, from [\d.]+ on \d{4}-\d\d-\d\d, call \+1 \(\d{3}\) \d{3}-\d{4} or user\.\w+@mail\.invalid\."
    assert re.fullmatch(shape, got[1].text) and not any(x in got[1].text for x in ("4111 1111", "10.1.2.3", "2024-02-29", "555-0100", "ann@"))
    assert (got[3].text, got[3].replaced, got[4].text, got[5].text) == (left, 0, None, "")
    numbers = spark.range(73_170).select(pseudonyms.permuted(F.col("id"), 270, 271, "key").alias("v"))
    assert numbers.agg(F.count_distinct("v"), F.min("v"), F.max("v")).first()[:] == (73_170, 0, 73_169)


def test_pseudonyms_of_other_formats(spark):
    # Made-up personal data: phone numbers, times, test card numbers and social security numbers.
    hidden = ["(212) 555-0100", "212-555-0100", "212.555.0100", "1-212-555-0100", "+1 212 555 0100", "+12125550100", "+49 30 1234567",
              "+44 20 7946 0958", "+33 1 23 45 67 89", "01 23 45 67 89", "030 1234567", "0171/1234567", "020 7946 0958", "+49 (0)30 1234567",
              "(017) 555-7713", "+1 (017) 555-7713", "3782 822463 10005", "3782-822463-10005", "123-45-6789", "665-99-9999", "899 01 0001", "2024-02-29"]
    kept = ["666-45-6789", "900-45-6789", "123-00-6789", "123-45-0000", "3782 822463 10006", "1234-56-789", "100-200-3000", "2024-02-30",
            "978-3-16-148410-0", "12 345 678", "v1.212.555.0100"]
    rows = [(i, f"Ask {x}, please {x}.") for i, x in enumerate(hidden + kept)] + [(99, "At 2024-02-29T10:00:00Z, +49 30 1234567 2024-02-29 5 people")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    new = {}
    for i, value in enumerate(hidden):
        assert (got[i].replaced, value in got[i].text) == (2, False), (value, got[i])
        assert re.sub("[0-9]", "0", got[i].text) == re.sub("[0-9]", "0", rows[i][1])
        new[value] = re.sub("[^0-9]", "", got[i].text.split(",")[0])
    assert len({new[x][-10:] for x in hidden[:6]}) == 1
    assert [x for i, x in enumerate(kept, len(hidden)) if got[i].text != rows[i][1]] == []
    assert got[99].replaced == 3 and got[99].text.endswith(" 5 people") and "T10:00:00Z, +49 " in got[99].text
    again = spark.createDataFrame([(i, r.text) for i, r in got.items()], "doc_id long, text string")
    assert {r.doc_id: r.replaced for r in pseudonyms.pseudonymise(again, "key").collect()} == {i: r.replaced for i, r in got.items()}


def test_dates_and_accounts_in_all_formats(spark):
    # Made-up dates, and account numbers that banks publish as examples.
    days = ["2024-02-29", "2024/02/29", "29.02.2024", "29/02/2024", "02/29/2024", "February 29, 2024", "29 February 2024", "Feb 29, 2024", "29 Feb 2024"]
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606"]
    kept = ["30.02.2024", "31/31/2024", "February 30, 2024", "DE88 3704 0044 0532 0130 00", "1.29.02.2024"]
    rows = [(i, f"See {x}.", "mine") for i, x in enumerate(days + accounts + kept)] + [(99, "long " * 200_000 + days[2], "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, values string").withColumn("_values", F.lit(7))
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    new = {x: got[i].text[4:-1] for i, x in enumerate(days + accounts + kept)}
    day = dt.date.fromisoformat(new[days[0]])
    forms = ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y", "%b %d, %Y", "%d %b %Y"]
    assert [dt.datetime.strptime(new[x], form).date() for x, form in zip(days, forms)] == [day] * len(days) and day != dt.date(2024, 2, 29)
    for x in accounts:
        plain = new[x].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
        assert new[x] != x and re.sub("[0-9]", "0", new[x]) == re.sub("[0-9]", "0", x)
    assert [new[x] for x in kept] == kept
    assert got[99].text.endswith("long " + new[days[2]]) and {(r["values"], r["_values"]) for r in got.values()} == {("mine", 7)}
    assert pseudonyms.pseudonymise(docs.limit(0), "key").count() == 0


def test_license_that_saves_most_is_confirmed():
    known = tuple((name, tuple(texts)) for name, texts in licenses.TEMPLATES.items())
    # Every notice in words of its own, against compression with every license's text.
    for name, texts in licenses.HEADERS.items():
        saved = licenses.savings(texts[0], known)
        (found,) = {x[0] for x in licenses.identify(f"Our tool.\n{texts[0]}\nRead on.", known)}
        assert found == name and saved[name] > 0
        assert all(other == name or saved[name] >= share or name == "BSD-3-Clause" for other, share in saved.items())


def test_deeply_wrapped_notice(spark):
    notice = licenses.HEADERS["GPL-3.0"][0].replace(" ", "\n\n   # ")
    rows = [(1, "word " * 300 + "\n" + notice + "\n" + "word " * 300)]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.license for r in got] == ["GPL-3.0"]


def test_licenses_are_told_apart(spark):
    lines = {"Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Released under the MIT License.": "MIT",
             "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
             "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "You need a license to fish here.": None}
    rows = [(i, f"Some text\n{line}\nmore") for i, line in enumerate(lines)] + [(9, None), (10, "")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.license for r in got} == {i: x for i, x in enumerate(lines.values()) if x}
    assert all(r.line_no == 1 for r in got)


def test_usual_wordings_of_licenses(spark):
    gnu = ("/* This {} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {}\n"
           " * License as published by the Free Software Foundation; either\n * version {} of the License, or (at your option) any later version. */")
    bsd = licenses.HEADERS["BSD-2-Clause"][0]
    texts = {
        "Licensed under the MIT License.": "MIT", "Distributed under the terms of the MIT license": "MIT", "It is MIT licensed.": "MIT",
        gnu.format("program", "General Public", "3"): "GPL-3.0", gnu.format("program", "General Public", "2"): "GPL-2.0",
        gnu.format("library", "Lesser General Public", "2.1"): "LGPL-2.1", gnu.format("program", "Affero General Public", "3"): "AGPL-3.0",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "Released under CC0.": "CC0-1.0", "Released under the ISC license": "ISC",
        "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy": "MPL-2.0",
        bsd.replace(": Redistributions", ":\n1. Redistributions").replace(". Redistributions in", ".\n2. Redistributions in"): "BSD-2-Clause",
        bsd.replace("This software is", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                    "promote products derived from this software without specific prior written permission. This software is"): "BSD-3-Clause",
        "Licensed under the Acme License, Version 2.0": None, "The MIT License is short.": None, "Work under MIT supervision": None}
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, x) for i, x in enumerate(texts.values()) if x]


def test_every_license_of_a_line(spark):
    texts = {"Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
             "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
             "Code: licensed under the MIT License. Texts: released under CC BY 4.0. " + "More words. " * 200: ["CC-BY-4.0", "MIT"],
             "Licensed under the MIT License.\nThis work is licensed under the GNU General Public\nLicense, version 2.": ["GPL-2.0", "MIT"],
             "Read about cats or the MIT License.": []}
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, x) for i, names in enumerate(texts.values()) for x in names]
    assert {(r.license, r.line_no) for r in got if r.doc_id == 3} == {("MIT", 0), ("GPL-2.0", 1)}


def test_wrapped_license_notices(spark):
    wrapped = ("# Our tool\n# This work is licensed under the GNU General Public\n# License, version 2.\n\nRead on.",
               "x = 1\n * Redistribution and use in source and binary forms, with or\n * without modification, are permitted provided\n"
               " * that the following conditions are met:", "All of it is released\nunder the MIT License.\nBuy a fishing license.",
               "Bring your license\nand your rod.")
    text = "\n".join(["word " * 50] * 20)
    rows = [*enumerate(wrapped), (8, f"{text}\n{wrapped[0]}\n{text}\n{wrapped[1]}")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line_no, r.license) for r in got) == [
        (0, 1, "GPL-2.0"), (1, 1, "BSD-3-Clause"), (2, 1, "MIT"), (8, 21, "GPL-2.0"), (8, 46, "BSD-3-Clause")]
    assert next(r.line for r in got if r.doc_id == 0) == "This work is licensed under the GNU General Public\n# License, version 2"


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOC)
    for operation in (shingle_join.similar_text_components, shingle_join.one_of_each, packing.pack_documents, interpolation.score_texts,
                      quality.judge_quality, quality.good_documents, boilerplate.remove_boilerplate, mixing.mix_sources,
                      mixing.mixed_corpus, licenses.find_licenses):
        assert operation(empty).count() == 0, operation.__name__
