"""Licence notices in documents, by patience alignment with known templates.

Words that occur once in the text and once in the template are anchors.  The longest
run of anchors in the same order on both sides is kept, and the gaps between them are
aligned in the same way.  The share of the template's words that find a partner is its
coverage, so reworded, wrapped or partly cut notices are found too.  Words that tell
licences apart have to be there, and none that belongs to another licence may be added.
A notice that the text denies does not count, nor does a reservation of all rights in the
copyright line of a licence.  Lines with an SPDX identifier are read as they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwise.llm.storage import table

_GNU = (("GPL-#", "GNU"), ("LGPL-#", "GNU Lesser"), ("AGPL-#", "GNU Affero"))
_CC = ("", "NC", "SA", "ND", "NC SA", "NC ND")
_CC_SPELLINGS = ({"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}, {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivs"},
                 {"NC": "Non-Commercial", "SA": "Share-Alike", "ND": "No-Derivatives"})
#: Short notices by which works state their licence.  ``#`` in a name is the version, which is read from the text.
NOTICES = (
    ("Apache-#", "Licensed under the Apache License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    *[(name, f"{start} under the {gnu} General Public License") for name, gnu in _GNU for start in ("This work is licensed", "Licensed")],
    *[(name, "This program is free software: you can redistribute it and/or modify it under the terms of the "
             f"{gnu} General Public License as published by the Free Software Foundation, either") for name, gnu in _GNU],
    ("MPL-#", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("MPL-#", "Licensed under the Mozilla Public License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("BSD", "Licensed under the BSD License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Licensed under the ISC License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Unlicense", "Released under the Unlicense"),
    ("CC0-#", "Licensed under CC0"),
    ("CC0-#", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    *[("-".join(["CC-BY", *terms.split(), "#"]), f"Licensed under CC BY {terms}") for terms in _CC],
    *dict.fromkeys(("-".join(["CC-BY", *terms.split(), "#"]), " ".join(
        ["Licensed under a Creative Commons Attribution", *[spelled[t] for t in terms.split()], "License"]))
        for spelled in _CC_SPELLINGS for terms in _CC),
    ("EPL-#", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("EPL-#", "Licensed under the Eclipse Public License"),
    ("proprietary", "All rights reserved"),
)
#: How the full texts of some licences begin.
OPENINGS = (
    ("Apache-2.0", "Apache License Version 2.0, January 2004 TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
)
#: Words that make a licence another one where they are added.
TERMS = frozenset("lesser affero nc nd sa noncommercial commercial sharealike alike noderivatives noderivs derivatives derivs".split())
#: Words that tell licences apart: a notice without those of its template is not that notice.
TELLING = TERMS | frozenset("apache mit gnu mozilla eclipse bsd isc unlicense unencumbered cc0 cc creative attribution".split())
LEAST_COVERAGE = 0.85
DENIALS = frozenset(("not", "never", "no", "neither", "nor"))
COPYRIGHT_LINE = 80  # characters between a reservation of all rights and the licence that follows it
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([^\s*/<]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[^\s*/<]+)*)")
_WORD = re.compile(r"\w+(?:\.\d+)*")
_VERSION = re.compile(r"v?(\d+(?:\.\d+)*)")


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that rises on both sides, by patience sorting."""
    tops: list[int] = []
    last: list[int] = []
    back = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        if pile == len(tops):
            tops.append(j)
            last.append(k)
        else:
            tops[pile], last[pile] = j, k
        back[k] = last[pile - 1] if pile else -1
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(pairs[k])
        k = back[k]
    return chain[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places ``(i, j)`` at which two word lists correspond, in order."""
    found, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = _longest_rise([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place])
        if anchors:
            found += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False) if i + 1 < k and j + 1 < m]
    return sorted(found)


def _plain(words: list[str]) -> list[str]:
    """Words with one spelling of "license" and of the Lesser GPL, once called the Library GPL."""
    return ["license" if w == "licence" else "lesser" if w == "library" and before == "gnu" else w
            for before, w in zip(["", *words], words, strict=False)]


def _version(words: list[str], after: int, last: int) -> int | None:
    """The place of the first version number after the licence's name, if there is one near."""
    for i in range(after + 1, min(last + 5, len(words))):
        if _VERSION.fullmatch(words[i]) and (i == after + 1 or words[i - 1] in ("version", "v", "license", "by")):
            return i
    return None


class Scanner:
    def __init__(self, notices: tuple[tuple[str, str], ...]):
        self.notices = []
        for name, text in notices:
            template = _plain(_WORD.findall(text.lower()))
            # The version and the word before it count as covered, so as many words less have to be in the template.
            extra = 2 * ("#" in name)
            least = LEAST_COVERAGE * (len(template) + extra) - extra
            self.notices.append((name, template, frozenset(template), TELLING.intersection(template), least))

    def scan(self, text: str) -> list[dict]:
        """The notices in a text, in order; of overlapping ones the one with more words found."""
        matches = list(_WORD.finditer(text.lower()))
        words = _plain([m[0] for m in matches])
        places: dict[str, list[int]] | None = None
        distinct, found = set(words), []
        for name, template, need, telling, least in self.notices:
            if not telling <= distinct or len(need & distinct) < least - (len(template) - len(need)):
                continue
            if places is None:
                places = {}
                for i, word in enumerate(words):
                    places.setdefault(word, []).append(i)
            # The template's rarest words say where it can be: one of them is there if it is covered.
            spare = 0 if telling else len(template) - int(least)
            rare = sorted(telling or need, key=lambda w: (len(places.get(w, ())), w))[:spare + 1]
            reach, end = len(template) + len(template) // 4, -1
            for at in sorted({i for w in rare for i in places.get(w, ())}):
                if at < end:
                    continue
                low = max(end, at - reach, 0)
                pairs = [(low + i, j) for i, j in align(words[low:at + reach], template)]
                if len(pairs) < least:
                    continue
                first, last = pairs[0][0], pairs[-1][0]
                told = [i for i, j in pairs if template[j] in telling]
                strange = TERMS.intersection(words[first:last + 2]) - telling
                denied = telling and DENIALS.intersection(words[max(first - 3, 0):first + 1])
                if strange or denied or len(told) < sum(w in telling for w in template):
                    continue
                title, size, total = name, len(pairs), len(template)
                if "#" in name:
                    place = _version(words, told[-1] if told else last, last)
                    title = name.replace("-#", "")
                    if place is not None:
                        number = _VERSION.fullmatch(words[place])[1]
                        title += f"-{number}" if "." in number else f"-{number}.0"
                        more = 1 + (words[place - 1] in ("version", "v"))
                        size, total, last = size + more, total + more, max(last, place)
                if size >= LEAST_COVERAGE * total:
                    end = last + 1
                    found.append((-size, matches[first].start(), matches[last].end(), title, size / total))
        for line in _SPDX.finditer(text):
            found += [(-len(words), line.start(1) + m.start(), line.start(1) + m.end(), m[0].strip("()"), 1.0)
                      for m in re.finditer(r"\S+", line[1]) if m[0] not in ("OR", "AND", "WITH")]
        kept: list[tuple] = []
        for item in sorted(found):
            if all(item[2] <= k[1] or item[1] >= k[2] for k in kept):
                kept.append(item)
        kept.sort(key=lambda k: k[1])
        own = [k for k, after in zip(kept, [*kept[1:], None], strict=False)
               if k[3] != "proprietary" or after is None or after[3] == "proprietary" or after[1] - k[2] > COPYRIGHT_LINE]
        return [{"license": k[3], "start": k[1], "end": k[2], "coverage": k[4]} for k in own]


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES + OPENINGS) -> DataFrame:
    """``doc_id`` and ``notices array<struct<license, start, end, coverage>>`` for every row;
    places are code points.  Null and empty texts have none, repeated rows are read each time,
    and an empty table gives no rows.  A very long text is read whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices)
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())]))
        for batch in batches:
            found = [scanner.scan(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "notices"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, notices array<struct<license:string,start:int,end:int,coverage:double>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, and where."""
    return scan_licenses(table(spark, folder, "documents"))
