"""Phrases, window filling and spelling variants, compared with plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import phrases, sketches, spelling, windows
from shoplens.llm.tokens import vocabulary

DOC = "doc_id long, text string, lang string, n long, a string, word string, part int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with set phrases, breaks, NULL, empty and very long texts."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abéz", k=rng.randint(1, 3))) for _ in range(40)]
    fixed = ["New York City", "in spite of", "of the", "to\x00be or not"]
    texts = []
    for size in [*rng.choices(range(1, 200), k=120), 40_000]:
        text = [rng.choice(words) if rng.random() < 0.8 else rng.choice(fixed) for _ in range(size)]
        texts.append("".join(w + rng.choice(["  ", " ", " ", " ", "\t", ", ", "\n", "\r\n", ".", "\x0b"]) for w in text))
    texts += [None, "", " \n.", "x" * 200_000]
    out = [(i, t, rng.choice(["en", "en", "de", None]), None, "a", "w", i) for i, t in enumerate(texts)]
    return [*out, out[0], out[0]]


def brute_phrases(rows, min_count, top):
    counts, total = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            own.update(tuple(words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        best = []
        for p, a in found.items():
            if any(100 * b >= 80 * a for q, b in found.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))):
                continue
            score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, total[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("part_bytes", [phrases.PART_BYTES, 20_000])
def test_phrases_match_plain_counts(spark, rows, monkeypatch, part_bytes):
    monkeypatch.setattr(phrases, "PART_BYTES", part_bytes)
    docs = spark.createDataFrame(rows, DOC).repartition(5)
    want = brute_phrases(rows, 30, 300)
    assert sorted(map(tuple, phrases.find_phrases(docs, top=300).collect())) == want and len(want) > 200


def test_summary_keeps_all_frequent_keys():
    rng = np.random.default_rng(4)
    keys = np.concatenate([rng.integers(0, 2**63, 50_000), np.repeat(rng.integers(0, 2**63, 300), 40)]).astype(np.uint64)
    rng.shuffle(keys)
    summary = sketches.FrequentKeys(len(keys) // 40 + 1)
    for part in np.array_split(keys, 70):
        summary.add(*sketches.added_up(part, np.ones(len(part), np.int64)))
    exact, counts = np.unique(keys, return_counts=True)
    assert 0 < summary.lowered < 40 and len(summary.keys) <= summary.capacity
    assert set(exact[counts >= 40]) <= set(summary.at_least(40))


@pytest.mark.parametrize("size", [64, 100, 2048])
def test_windows_hold_every_token_once(spark, rows, size):
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(vocabulary())
    docs = spark.createDataFrame(rows, DOC).repartition(3)
    pieces, want = windows.fill_windows(docs, size=size).collect(), Counter()
    for doc_id, text, *_ in rows:
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        want.update((doc_id, i, x, len(ids)) for i, x in enumerate(ids))
    got, places = Counter(), {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        got.update((p.doc_id, p.start + i, x, p.doc_tokens) for i, x in enumerate(ids))
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert got == want
    for place in places.values():
        filled = sum(n for _, n in place)
        assert [at for at, _ in sorted(place)] == np.cumsum([0, *[n for _, n in sorted(place)]])[:-1].tolist()
        assert size - 16 <= filled <= size or filled & (filled - 1) == 0


def test_tightest_window_is_found():
    rng, rooms, is_open = random.Random(2), windows.Rooms(100), set()
    for _ in range(2000):
        room = rng.randint(0, 100)
        is_open ^= {room}
        rooms.mark(room, room in is_open)
        need = rng.randint(1, 100)
        assert rooms.tightest(need) == min((x for x in is_open if x >= need), default=None)


def test_best_fit_equals_one_piece_at_a_time():
    rng = random.Random(6)
    for _ in range(30):
        sizes = sorted((rng.randint(1, 50) for _ in range(200)), reverse=True)
        free = []
        for n in sizes:
            fits = [x for x in free if x >= n]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else 50) - n)
        plan = windows.best_fit(Counter(sizes), 50)
        assert plan.windows == len(free)
        assert sorted(50 - f for _, number, f in plan.open.tolist() for _ in range(number)) == sorted(x for x in free if x)


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("slice_words, sent_bytes", [(spelling.SLICE_WORDS, spelling.SENT_BYTES), (60, 200)])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, slice_words, sent_bytes):
    monkeypatch.setattr(spelling, "SLICE_WORDS", slice_words)
    monkeypatch.setattr(spelling, "SENT_BYTES", sent_bytes)
    rng = random.Random(9)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(260)} | {"a" * 500, "a" * 499, "z𝒳yyy", "zyyyy"}
    occurrences = [w for w in sorted(words) for _ in range(rng.choice([1, 3, 3, 4, 7, 8, 20, 60]))] + [None, ""] * 5
    n = {w: k for w, k in Counter(occurrences).items() if w and len(w) >= 5 and k >= 3}
    form, want = {}, []
    around = {w: [v for v in n if near(v, w)] for w in n}
    for w in n:
        best = min(around[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        want.append((w, form[w], root, n[w], len(around[w]), n.get(form[w])))
    data = spark.createDataFrame([(w, 1, "x") for w in occurrences], "word string, n int, near string").repartition(3)
    got = [tuple(r) for r in spelling.spelling_variants(data).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(x[1] != x[2] for x in want if x[1])


def test_letter_runs(spark):
    text = "Déjà-vu, IT'S ÀB×c 42xĀy"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    want = [x.translate({i: i + 32 for i in range(65, 91)}) for x in re.findall("[A-Za-zÀ-ÿ]+", text)]
    assert [r.word for r in spelling.letter_runs(docs).collect()] == want


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOC)
    for operation in (phrases.find_phrases, windows.fill_windows, spelling.spelling_variants):
        assert operation(empty).count() == 0, operation.__name__
