"""Licence notices inside texts, found by patience alignment with known wordings.

Words that are unique both to a stretch of text and to a wording are anchors. The
longest run of anchors in the same order is kept, and the gaps between them are
aligned in the same way. The share of the wording that is matched is its coverage.
Words that tell licences apart, such as names and versions, must match exactly.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.llm.frames import load

#: The usual wordings of licence notices, by SPDX identifier.
WORDINGS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights under CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring "
                "rights to this software to the public domain worldwide"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
]
for _short, _name, _version in [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"),
                                ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"),
                                ("AGPL", "Affero General", "3")]:
    _id = f"{_short}-{float(_version)}"
    _notice = f"This work is licensed under the GNU {_name} Public License, version {_version}"
    WORDINGS += [
        (_id, _notice),
        (f"{_id}-or-later", f"{_notice} or later"),
        (f"{_id}-or-later", f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License "
                            f"as published by the Free Software Foundation, either version {_version} of the License, or "
                            "(at your option) any later version"),
    ]
for _short, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _scope in [("3.0", "Unported"), ("4.0", "International")]:
        _id = f"CC-{_short}-{_version}"
        WORDINGS += [(_id, f"Licensed under CC {_short} {_version}"),
                     (_id, f"Licensed under a Creative Commons {_name} {_version} {_scope} License")]
COVERAGE = 0.8
#: Words that make another licence of a notice when they are added to it.
QUALIFIERS = {"lesser", "library", "affero", "attribution", "nc", "noncommercial", "sa", "sharealike", "nd", "noderivatives"}
#: Words, besides version numbers, without which a notice does not name its licence.
NAMES = QUALIFIERS | {"apache", "mit", "gnu", "general", "public", "mozilla", "creative", "commons", "cc", "cc0",
                      "eclipse", "later"}
#: A version number is one word, and so are the parts of a licence's name that are also written apart.
WORD = re.compile(r"\bv?\d+(?:\.\d+)*\b|non[-\s]commercial|share[-\s]alike|no[-\s]deriv\w*|\w+")
VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")


def plain(word: str) -> str:
    """One spelling of a word: versions without a leading v and closing zeros, names written together."""
    if version := word[-1].isdigit() and VERSION.fullmatch(word):
        return version[1]
    word = word if word.isalpha() else re.sub(r"[-\s]", "", word)
    return "noderivatives" if word.startswith("noderiv") else word


def align(text: list[str], wording: list[str]) -> list[tuple[int, int]]:
    """Matching places of two word lists by patience alignment, in order."""
    matches, gaps = [], [(0, len(text), 0, len(wording))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == wording[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == wording[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        ours, theirs = Counter(text[a:a_end]), Counter(wording[b:b_end])
        place = {wording[j]: j for j in range(b, b_end) if theirs[wording[j]] == 1}
        anchors = [(i, place[text[i]]) for i in range(a, a_end) if ours[text[i]] == 1 and text[i] in place]
        if anchors:
            bounds = [*_longest_rising(anchors), (a_end, b_end)]
            matches += bounds[:-1]
            gaps.append((a, bounds[0][0], b, bounds[0][1]))
            gaps += [(i + 1, i_next, j + 1, j_next)
                     for (i, j), (i_next, j_next) in zip(bounds, bounds[1:], strict=False)]
    return sorted(matches)


def _longest_rising(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose places rise in both lists."""
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(anchors):
        pile = bisect_left(tails, j)
        before.append(ends[pile - 1] if pile else -1)
        tails[pile:pile + 1], ends[pile:pile + 1] = [j], [k]
    kept, k = [], ends[-1]
    while k >= 0:
        kept.append(anchors[k])
        k = before[k]
    return kept[::-1]


def _tightened(text: list[str], matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words matched as near to the middle one as they occur, so that no other notice lies between."""
    middle = len(matches) // 2
    result = [matches[middle]]
    for i, j in matches[middle + 1:]:
        result.append((text.index(text[i], result[-1][0] + 1), j))
    for i, j in matches[:middle][::-1]:
        result.insert(0, (next(k for k in range(result[0][0] - 1, -1, -1) if text[k] == text[i]), j))
    return result


def _same_licence(text: list[str], wording: list[str], matches: list[tuple[int, int]]) -> bool:
    """Whether all names and versions of the wording are matched and the text adds none that changes the licence."""
    ours, theirs = {i for i, _ in matches}, {j for _, j in matches}
    versioned = any(w[0].isdigit() for w in wording)
    return (all(j in theirs for j, w in enumerate(wording) if w in NAMES or w[0].isdigit())
            and not any(text[i] in QUALIFIERS or versioned and text[i][0].isdigit()
                        for i in range(matches[0][0], matches[-1][0]) if i not in ours))


class Scanner:
    """Finds the wordings in texts."""

    def __init__(self, wordings: list[tuple[str, str]], coverage: float = COVERAGE):
        self.coverage = coverage
        self.wordings = [(name, words, set(words))
                         for name, wording in wordings if (words := [plain(w) for w in WORD.findall(wording.lower())])]
        self.known = set().union(*(kinds for _, _, kinds in self.wordings))

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """Licence, first and last character and coverage of every notice, in text order."""
        lowered = (text or "").lower()
        present = self.known.intersection(map(plain, set(WORD.findall(lowered))))
        likely = [w for w in self.wordings
                  if w[2] & NAMES <= present and sum(word in present for word in w[1]) >= self.coverage * len(w[1])]
        if not likely:
            return []
        spans = [m.span() for m in WORD.finditer(lowered)]
        words = [plain(lowered[a:b]) for a, b in spans]
        places: dict[str, list[int]] = {}
        for i, word in enumerate(words):
            if word in present:
                places.setdefault(word, []).append(i)
        found = []
        for name, wording, kinds in likely:
            # A notice holds the wording's rarest words; one of them may be missing, so several are tried.
            missing = len(wording) - int(self.coverage * len(wording)) + 1
            rarest = sorted(kinds & present, key=lambda w: (len(places[w]), w))[:missing]
            starts = {i - wording.index(w) for w in rarest for i in places[w]}
            slack, last = len(wording) // 4 + 1, -1
            for start in sorted(starts):
                low = max(start - slack, last + 1, 0)
                near = words[low:start + len(wording) + slack]
                matches = align(near, wording)
                if not matches or len(matches) < self.coverage * len(wording):
                    continue
                matches = _tightened(near, matches)
                if _same_licence(near, wording, matches):
                    first, last = low + matches[0][0], low + matches[-1][0]
                    found.append((name, spans[first][0], spans[last][1], len(matches) / len(wording)))
        # "Version 3 or later" starts with the notice of version 3 alone, and so does ISC with that of 0BSD.
        longer = {("0BSD" if name == "ISC" else name.removesuffix("-or-later"), start) for name, start, *_ in found
                  if name == "ISC" or name.endswith("-or-later")}
        kept: list[tuple[str, int, int, float]] = []
        for notice in sorted((f for f in found if f[:2] not in longer), key=lambda f: f[1:3]):
            # The third clause makes BSD-3-Clause of the licence that begins like BSD-2-Clause.
            if notice[0] == "BSD-3-Clause" and (begun := [k for k in kept if k[0] == "BSD-2-Clause"]):
                kept.remove(begun[-1])
            kept.append(notice)
        return kept


def scan(df: DataFrame, row_id: str = "doc_id", text: str = "text",
         wordings: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row for every licence notice: ``row_id``, license, start, end (characters) and coverage.

    Texts without a notice, null and empty ones have no rows; repeated notices have
    one each.
    """
    scanner = Scanner(WORDINGS if wordings is None else wordings)

    def notices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *match) for i, t in zip(batch.iloc[:, 0], batch.iloc[:, 1], strict=True)
                    for match in scanner.scan(t)]
            yield pd.DataFrame(rows, columns=[row_id, "license", "start", "end", "coverage"])

    kind = df.schema[row_id].dataType.simpleString()
    return df.select(row_id, text).mapInPandas(
        notices, f"`{row_id}` {kind}, license string, start long, end long, coverage double")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in ``documents``, with the document's licences together in ``licenses``."""
    found = scan(load(spark, tables_dir, "documents"))
    return found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("license")).alias("licenses"),
        F.array_sort(F.collect_list(F.struct("start", "end", "license", "coverage"))).alias("notices"))
