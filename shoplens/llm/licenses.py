"""Finding license notices by how much a known text helps to compress them."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What licenses are called in notices such as "Licensed under the MIT License".
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPLv3", "AGPL-3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-3-Clause"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0-1.0", "Creative Commons Zero v1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL v2", "GPL version 2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL v3", "GPL version 3", "GPLv3", "GPL-3.0"],
    "ISC": ["ISC License", "ISC"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPLv3", "LGPL-3.0"],
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL-2.0"],
}
GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License "
       "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
# The standard headers of source files, and the openings of full texts.
HEADERS = {
    "AGPL-3.0": [GNU.format("program", "Affero General Public", 3)],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "BSD-2-Clause": [BSD + " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
                     "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
                     "in the documentation and/or other materials provided with the distribution. This software is provided by the copyright holders "
                     "and contributors \"as is\" and any express or implied warranties"],
    "BSD-3-Clause": [BSD],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "GPL-2.0": [GNU.format("program", "General Public", 2)],
    "GPL-3.0": [GNU.format("program", "General Public", 3)],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": [GNU.format("library", "Lesser General Public", 2.1)],
    "LGPL-3.0": [GNU.format("library", "Lesser General Public", 3)],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
TEMPLATES = {
    license: [form.format(name) for name in names for form in (
        "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.", "Licensed under {}.", "License: {}.")]
    + [f"SPDX-License-Identifier: {tag}" for tag in (license, f"{license}-only", f"{license}-or-later", f"{license}+")]
    + [f"{link} {name}" for name in names for link in ("or", "or the", "and", "and the")]
    + [f"is {names[-1]} licensed"] + HEADERS.get(license, [])
    for license, names in NAMES.items()}
# Every notice has one of these words, and the line that holds its first one reports it.
TRIGGER = (r"(?i)licen[sc]e|copyright|permission|redistribut|creative commons|\bCC0|\bCC[ -]BY|GPL"
           r"|(?:released|distributed|published|available) under")
#: Share of a long notice's words that a block may lack or have besides.
MAX_DIFFERENCE = 0.15
#: Words of a short notice that a block may lack, and have besides.
SHORT_LACKS, SHORT_ADDS = 1, 3
# A notice that starts so goes on with another license of the notice right before it.
LINKS = ("or", "and")
#: Words that may stand between the two, such as "License" or a web address.
GAP = 6
WORD = re.compile(r"\w+(?:[-.]\w+)*\+?")
# Capitalised words of notices that are no part of a license's name.
PLAIN = {"license", "licence", "version", "free", "software", "foundation", "source", "code", "form", "international", "universal"}


def _words(text: str) -> list[str]:
    return [w.removesuffix(".0") if w[0].isdigit() or w[0] == "v" else w for w in WORD.findall(text.lower())]


@dataclass(frozen=True)
class Notice:
    """A template's words, those that must all be there, and how many others may differ."""

    license: str
    words: tuple[str, ...]
    exact: frozenset[str]
    lacks: int
    adds: int


@lru_cache(maxsize=4)
def _notices(templates: tuple[tuple[str, tuple[str, ...]], ...]) -> tuple[list[Notice], frozenset[str]]:
    """All templates, and the words of all licenses' names."""
    out, names = [], set()
    for name, texts in templates:
        for text in texts:
            words = tuple(_words(text))
            # Names and versions: words with a digit or two capitals, or capitalised within a sentence.
            inner = re.sub(r"(?:^|[.:] )\w(?=[a-z ])", "", text)
            exact = {w for raw in WORD.findall(text) if re.search(r"\d|[A-Z]{2}", raw) for w in _words(raw)}
            exact |= {w for raw in WORD.findall(inner) if raw[0].isupper() for w in _words(raw)} - PLAIN
            names |= {w for w in exact if re.search("[a-z]", w)} - {"by"}
            allowed = int(MAX_DIFFERENCE * len(words))
            short = len(words) < 15
            if words[0] in LINKS:
                out.append(Notice(name, words, frozenset(words), 0, 0))
                continue
            out.append(Notice(name, words, frozenset(exact | ({"under"} & set(words) if short else set())),
                              (SHORT_LACKS if len(words) > 3 or "under" in words else 0) if short else allowed, (SHORT_ADDS if len(words) > 3 else 0) if short else allowed))
    return out, frozenset(names)


@lru_cache(maxsize=4)
def _compressors(templates: tuple[tuple[str, tuple[str, ...]], ...]):
    plain = zstandard.ZstdCompressor(level=19)
    made = {name: zstandard.ZstdCompressor(level=19, dict_data=zstandard.ZstdCompressionDict(
        "\n".join(notices).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for name, notices in templates}
    return plain, made


def wording_difference(words: Sequence[str], notice: Sequence[str]) -> tuple[list[str], int, int]:
    """Words of ``notice`` that ``words`` lack (``-word``) and words found among
    them instead (``+word``); then the first and last word of the place."""
    same = [m for m in SequenceMatcher(None, notice, words, autojunk=False).get_matching_blocks() if m.size]
    if not same:
        return [f"-{w}" for w in notice], 0, 0
    kept_a = {i for m in same for i in range(m.a, m.a + m.size)}
    kept_b = {i for m in same for i in range(m.b, m.b + m.size)}
    return [f"-{w}" for i, w in enumerate(notice) if i not in kept_a] + [
        f"+{words[i]}" for i in range(min(kept_b), max(kept_b)) if i not in kept_b], min(kept_b), max(kept_b)


def _places(words: list[str], at: Mapping[str, list[int]], notice: Notice, names: frozenset[str]) -> Iterator[tuple[int, int, str]]:
    """First word, last word and wording differences wherever ``notice`` stands in ``words``."""
    if any(w not in at for w in notice.exact) or sum(w not in at for w in notice.words) > notice.lacks:
        return
    # One of these words must be there, so only their surroundings are compared.
    anchors = sorted(notice.exact - {"under"}, key=lambda w: len(at[w]))[:1] or sorted(set(notice.words), key=lambda w: (-len(w), w))[:notice.lacks + 1]
    room = notice.lacks + notice.adds
    starts = sorted({i - j for w in anchors for j, own in enumerate(notice.words) if own == w for i in at.get(w, ())})
    versioned = any(re.search(r"\d", w) for w in notice.exact)
    for start in starts:
        low = max(0, start - room)
        changed, first, last = wording_difference(words[low:start + len(notice.words) + room], notice.words)
        lacks = [c[1:] for c in changed if c[0] == "-"]
        adds = [c[1:] for c in changed if c[0] == "+"]
        if (len(lacks) <= notice.lacks and len(adds) <= notice.adds and notice.exact.isdisjoint(lacks) and names.isdisjoint(adds)
                and not (versioned and any(re.search(r"\d", w) for w in adds))):
            yield low + first, low + last, " ".join(changed)


def _links(block: str, start: int) -> bool:
    return WORD.match(block, start)[0].lower() in LINKS


def savings(block: str, templates: tuple[tuple[str, tuple[str, ...]], ...]) -> dict[str, float]:
    """The share of a block's compressed size that the text of each license saves as
    a raw dictionary, best first; licenses that save nothing are left out."""
    plain, made = _compressors(templates)
    data = block.encode()
    size = len(plain.compress(data))
    shares = {license: (size - len(own.compress(data))) / size for license, own in made.items()}
    return {license: share for license, share in sorted(shares.items(), key=lambda x: (-x[1], x[0])) if share > 0}


@lru_cache(maxsize=1024)
def confirmed(block: str, place: int, templates: tuple[tuple[str, tuple[str, ...]], ...]) -> list[tuple[int, int, int, float, str, str, int, int]]:
    """The notices in a candidate block whose first telling word stands at ``place``,
    and those that may go on from another one: rank of the license by savings,
    negative length, number of differences, saving, license, differences, start, end."""
    notices, names = _notices(templates)
    spans, words, telling, out = [m.span() for m in WORD.finditer(block)], _words(block), re.compile(TRIGGER), []
    at: dict[str, list[int]] = {}
    for i, w in enumerate(words):
        at.setdefault(w, []).append(i)
    for rank, (license, share) in enumerate(savings(block, templates).items()):
        for notice in (n for n in notices if n.license == license):
            for first, last, changed in _places(words, at, notice, names):
                start, end = spans[first][0], spans[last][1]
                own = telling.search(block, start, end)
                if notice.words[0] in LINKS or own and own.start() == place:
                    out.append((rank, first - last, len(changed), share, license, changed, start, end))
    return out


def identify(block: str, templates: tuple[tuple[str, tuple[str, ...]], ...], low: int = 0,
             high: int | None = None) -> list[tuple[str, float, str, int, int, int]]:
    """License, saving, wording differences, start, end and first telling word of
    all notices in a block. Where one names several licenses, each is a notice,
    and they share the telling word.

    The words around each telling word, as many as the longest notice has on either
    side, are compressed with every license's text. The license that saves most is
    taken if its wording confirms it, names and versions all being there; else the
    next one is tried. Of a license's notices at one place, the longest counts.
    With ``low`` and ``high``, only notices that can matter between them are sought.
    """
    reach = max(len(n.words) + n.lacks + n.adds for n in _notices(templates)[0])
    spans = [m.span() for m in WORD.finditer(block)]
    begins, found = [start for start, _ in spans], set()
    since = begins[max(bisect_right(begins, low) - 1 - reach, 0)] if begins else 0
    for word in re.compile(TRIGGER).finditer(block, since, len(block) if high is None else high):
        middle = max(bisect_right(begins, word.start()) - 1, 0)
        first = begins[max(0, middle - reach)]
        candidate = block[first:spans[min(len(spans) - 1, middle + reach)][1]]
        found |= {(word.start(), *rest, first + start, first + end)
                  for *rest, start, end in confirmed(candidate, word.start() - first, templates)}
    out = []
    for place, *_, share, license, changed, start, end in sorted(x for x in found if not _links(block, x[-2])):
        if all(end <= x[3] or start >= x[4] for x in out):
            out.append((license, round(share, 4), changed, start, end, place))
    for *_, share, license, changed, start, end in sorted((x for x in found if _links(block, x[-2])), key=lambda x: (x[-2], x)):
        before = max((x for x in out if x[3] < start), key=lambda x: x[4], default=None)
        if before and before[4] <= start and len(WORD.findall(block, before[4], start)) <= GAP and all(end <= x[3] or start >= x[4] for x in out):
            out.append((license, round(share, 4), changed, start, end, before[5]))
    return sorted(out, key=lambda x: x[3])


def notices_at(before: str, line: str, after: str, templates: tuple[tuple[str, tuple[str, ...]], ...]) -> list[tuple[str, float, str, str]]:
    """License, saving, wording differences and text of the notices whose first
    telling word ``line`` holds; the text is ``line`` unless a notice is wrapped."""
    block, out = f"{before}\n{line}\n{after}", []
    low, high = len(before) + 1, len(before) + 1 + len(line)
    for license, share, changed, start, end, telling in identify(block, templates, low, high):
        if low <= telling < high:
            out.append((license, share, changed, line if low <= start and end <= high else block[start:end]))
    return out


def find_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES) -> DataFrame:
    """``doc_id, line_no, license, saved, difference, line`` for every license
    notice in ``docs(doc_id, text)``.

    ``line`` is the line that holds the notice; of a notice wrapped over several
    lines it is the notice, and ``line_no`` that of its first telling word.
    A line with several notices has a row for each.
    ``saved`` is the share of compressed size that the license's text as a raw
    dictionary saves around the notice, ``difference`` lists the changed words. NULL and
    empty texts have no lines; repeated rows are reported again.
    """
    known = tuple((name, tuple(notices)) for name, notices in templates.items())
    # A wrapped notice may have a word to a line, empty lines between them, and marks before each.
    longest = max((text for _, texts in known for text in texts), key=len)
    around, n_lines = 3 * len(longest), 2 * len(longest.split())

    def scan(batches):
        for rows in batches:
            blocks = zip(*(rows.column(c).to_pylist() for c in ("before", "line", "after")))
            found = [(i, *x) for i, block in enumerate(blocks) for x in notices_at(*block, known)]
            hits = pa.array([x[0] for x in found], pa.int64())
            columns = [pa.array([x[i] for x in found], kind)
                       for i, kind in enumerate((pa.string(), pa.float64(), pa.string(), pa.string()), 1)]
            some = rows.take(hits)
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("line_no"), *columns],
                                             ["doc_id", "line_no", "license", "saved", "difference", "line"])

    def block(i):
        before = F.array_join(F.slice("lines", F.greatest(i - n_lines, F.lit(0)) + 1, F.least(i, F.lit(n_lines))), "\n")
        after = F.array_join(F.slice("lines", i + 2, F.lit(n_lines)), "\n")
        return F.struct(i.alias("line_no"), F.get("lines", i).alias("line"),
                        F.right(before, F.lit(around)).alias("before"), F.left(after, F.lit(around)).alias("after"))

    lines = docs.where(F.col("text").rlike(TRIGGER)).select(F.col("doc_id").cast("long"), F.split("text", "\n", -1).alias("lines"))
    telling = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i).rlike(TRIGGER))
    return lines.select("doc_id", F.inline(F.transform(telling, block))).mapInArrow(
        scan, "doc_id long, line_no int, license string, saved double, difference string, line string")
