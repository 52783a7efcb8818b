"""Quality rules for documents: word counts, repetition and perplexity bands.

Perplexity comes from a modified Kneser-Ney model of letter sequences, one for
each language. Spark counts the n-grams of bytes of all texts and derives the
probabilities with joins. The model covers the texts that it measures, so each of
their n-grams is in it, under its own code. Tasks get it in parts of limited size
and look their distinct n-grams up in one part after another.
A document whose perplexity lies far outside what is usual for its language, on
either side, is rejected: babble and markup above, endless repetition below.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import stored
from shoplens.llm.words import SPACE, mix, sequence_hashes, text_chunks, word_hashes

ORDER = 5
#: About how many n-grams a part of the model has.
PART_GRAMS = 4_000_000
#: How many quartile distances beyond the quartiles a document's value may lie.
FENCE = 2.0
SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
FEATURES = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, bits double")


def gram_codes(texts: list[bytes], langs: list[str | None]) -> np.ndarray:
    """The n-gram that ends in each byte of ``texts``: its bytes in the lower 40
    bits, the language above. Texts start after line breaks."""
    sizes = np.array([len(t) for t in texts])
    pad = b"\n" * (ORDER - 1)
    data = np.frombuffer(pad + pad.join(texts), np.uint8).astype(np.int64)
    code = np.zeros(len(data) - ORDER + 1, np.int64)
    for i in range(ORDER):
        code = code << 8 | data[i:len(code) + i]
    if len(texts) > 1:  # leave out what ends in the breaks between texts
        own = np.ones(len(code), bool)
        ends = np.cumsum(sizes)[:-1] + np.arange(len(texts) - 1) * (ORDER - 1)
        own[(ends[:, None] + np.arange(ORDER - 1)).ravel()] = False
        code = code[own]
    lang = np.array([zlib.crc32((x or "").encode()) & 0x7FFFFF for x in langs], np.int64)
    return code | np.repeat(lang << 40, sizes)


def count_grams(docs: DataFrame) -> DataFrame:
    """``(gram, n)`` over all texts. Tasks add their counts up before the shuffle."""

    def merged(held):
        codes, where = np.unique(np.concatenate([x for x, _ in held]), return_inverse=True)
        return codes, np.bincount(where, np.concatenate([n for _, n in held])).astype(np.int64)

    def count(batches):
        held, size = [], 0
        for rows, texts in text_chunks(batches, 1 << 21):
            held.append(np.unique(gram_codes(texts, rows.column("lang").to_pylist()), return_counts=True))
            size += len(held[-1][0])
            if size > 1 << 22:
                held = [merged(held)]
                size = len(held[0][0])
                if size > 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], ["gram", "n"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged(held)], ["gram", "n"])

    return docs.select("text", "lang").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _part(gram: Column, size: int, skip: int = 0) -> Column:
    """The ``size`` bytes of an n-gram before its last ``skip``, with its language."""
    low = F.shiftright(gram.bitwiseAND(F.lit((1 << 40) - 1)), 8 * skip).bitwiseAND(F.lit((1 << 8 * size) - 1))
    return F.shiftleft(F.shiftright(gram, 40), 40).bitwiseOR(low)


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``(gram, n, p)``: the interpolated probability of the last byte of every
    n-gram after the others."""
    levels, grams = {}, counts
    for size in range(ORDER, 0, -1):
        levels[size] = grams
        # Shorter n-grams count the different bytes that they follow.
        grams = grams.groupBy(_part(F.col("gram"), size - 1).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    lower = None
    for size in range(1, ORDER + 1):
        own = levels[size].withColumn("context", _part(F.col("gram"), size - 1, 1))
        n = [float(x) for x in own.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first()]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        # Each discount must stay below the count it is taken from.
        cut = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) if n[i - 1] else 0.5 for i in (1, 2, 3)]
        cut = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        around = own.groupBy("context").agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("left"))
        own = own.join(around, "context")
        share = (F.col("n") - cut) / F.col("total")
        if lower is None:
            level = own.select("gram", "n", (share + F.col("left") / 256).alias("p"))
        else:
            below = lower.select(F.col("gram").alias("shorter"), F.col("p").alias("p_below"))
            level = (own.withColumn("shorter", _part(F.col("gram"), size - 1)).join(below, "shorter")
                     .select("gram", "n", (share + F.col("left") * F.col("p_below")).alias("p")))
        lower = stored(level, "letter_model")
    return lower


def letter_model(docs: DataFrame, part_grams: int = PART_GRAMS) -> list[Broadcast]:
    """All n-grams of ``docs(text, lang)``, sorted, with the bits of their last
    byte, in parts made of whole files of the stored model."""
    grams, file = kneser_ney(stored(count_grams(docs), "letter_counts")), F.col("_metadata.file_name")
    parts, size = [[]], 0
    for name, n in sorted(map(tuple, grams.groupBy(file.alias("file")).count().collect())):
        if parts[-1] and size + n > part_grams:
            parts.append([])
            size = 0
        parts[-1].append(name)
        size += n
    sent = []
    for names in parts:
        table = grams.where(file.isin(names)).select("gram", (-F.log2("p")).cast("float").alias("bits")).toArrow()
        gram, bits = (table.column(c).to_numpy() for c in ("gram", "bits"))
        order = np.argsort(gram)
        sent.append(docs.sparkSession.sparkContext.broadcast((gram[order], bits[order])))
    return sent


def gram_bits(grams: np.ndarray, model: list[Broadcast]) -> np.ndarray:
    """The bits of each n-gram's last byte. Only one part of several is in memory."""
    out = np.full(len(grams), np.nan)
    for part in model:
        own, bits = part.value
        if len(own):
            at = np.minimum(np.searchsorted(own, grams), len(own) - 1)
            found = own[at] == grams
            out[found] = bits[at[found]]
        if len(model) > 1:
            del own, bits
            vars(part).pop("_value", None)
    return out


def _chunk(model: list[Broadcast]) -> int:
    """Bytes of text to measure at once: more where parts must be loaded each time."""
    return 1 << 20 if len(model) == 1 else 1 << 23


def _repeats(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many words of each text lie in a run of three that it has twice."""
    runs, owner = sequence_hashes(words, 3), np.repeat(np.arange(len(counts)), counts)
    covered = np.zeros(len(words) + 2, bool)
    if len(runs):
        own = owner[:-2] == owner[2:]
        keys = mix(runs[own] ^ mix(owner[:-2][own].astype(np.uint64)))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
        for i in range(3):
            covered[np.flatnonzero(own)[twice] + i] = True
    return np.bincount(owner, covered[: len(words)], minlength=len(counts)).astype(np.int64)


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def measures(ids: list, texts: list[bytes], langs: list, model: list[Broadcast]) -> list[np.ndarray | list]:
    """The columns of ``FEATURES`` for some documents."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    words, counts = word_hashes(texts, fold=False)
    grams, where = np.unique(gram_codes(texts, langs), return_inverse=True)
    bits = _sums(gram_bits(grams, model)[where], sizes) / np.maximum(sizes, 1)
    return [ids, langs, counts, _sums((~SPACE[data]) & (data & 0xC0 != 0x80), sizes), _sums(SYMBOL[data], sizes),
            [_repeated_lines(t) for t in texts], _repeats(words, counts), bits]


def quality_features(docs: DataFrame, model: list[Broadcast]) -> DataFrame:
    """``FEATURES`` of every row of ``docs(doc_id, text, lang)``: ``n_words`` and
    the code points in them, symbols like ``#`` and ``|``, lines equal to an
    earlier one, words in repeated three-word runs, and bits per byte (the log2
    of the perplexity). NULL texts count as empty. ``model`` is that of ``docs``."""

    def measure(batches):
        for rows, texts in text_chunks(batches, _chunk(model)):
            columns = measures(rows.column("doc_id").to_pylist(), texts, rows.column("lang").to_pylist(), model)
            kinds = [pa.int64(), pa.string(), *[pa.int64()] * 5, pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], [x.split()[0] for x in FEATURES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(measure, FEATURES)


BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def perplexity_bands(features: DataFrame, fence: float = FENCE) -> DataFrame:
    """``(band_lang, low, high)``: the bits per byte that are usual in each
    language, over documents that pass the counting rules."""
    q = F.percentile_approx("bits", [0.25, 0.75], 1000)
    quarters = features.where(f"not ({BASE_FAILED})").groupBy(F.col("lang").alias("band_lang")).agg(q.alias("q"))
    spread = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(0.01)) * fence
    return quarters.select("band_lang", (F.col("q")[0] - spread).alias("low"), (F.col("q")[1] + spread).alias("high"))


def judge_quality(docs: DataFrame, fence: float = FENCE) -> DataFrame:
    """``FEATURES`` with ``base_failed`` and ``kept`` for every row of ``docs``.

    Too short and repetitive texts fail; others are kept within the band of
    their language. NULL is a language of its own.
    """
    docs = docs.select("doc_id", "text", "lang")
    features = stored(quality_features(docs, letter_model(docs)), "quality_features")
    bands = perplexity_bands(features, fence)
    kept = ~F.expr(BASE_FAILED) & F.coalesce(F.col("bits").between(F.col("low"), F.col("high")), F.lit(True))
    return (features.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select(*features.columns, F.expr(BASE_FAILED).alias("base_failed"), kept.alias("kept")))


def good_documents(docs: DataFrame, fence: float = FENCE) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns.

    Texts are measured once for the bands, a row for each language, and again to
    filter them where they are read, so no text is shuffled.
    """
    model = letter_model(docs)
    bands = {r["band_lang"]: (r["low"], r["high"]) for r in perplexity_bands(quality_features(docs, model), fence).toLocalIterator()}

    def good(batches):
        for rows, texts in text_chunks(batches, _chunk(model)):
            langs = rows.column("lang").to_pylist()
            _, _, words, _, _, _, repeated, bits = measures([], texts, langs, model)
            low, high = np.array([bands.get(x, (-np.inf, np.inf)) for x in langs]).T
            yield rows.filter(pa.array((words >= 50) & (100 * repeated <= 50 * words) & (bits >= low) & (bits <= high)))

    return docs.mapInArrow(good, docs.schema)
