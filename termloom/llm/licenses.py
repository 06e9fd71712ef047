"""License notices in documents, found by patience alignment with known notices.

The alignment is anchored on words that occur once in the text window and once
in the notice; the longest run of anchors in the same order is kept, and the
gaps between anchors are aligned the same way.  Coverage is the share of the
notice's words that were aligned, so changed names, dates or line breaks cost
little.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.common import table, utf8, words

COVERAGE = 0.8

#: Customary notices by license, each with the words that tell it from other licenses: a match must hold all of them.
NOTICES = [
    ("MIT", "Released under the MIT License.", "mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction", "charge restriction"),
    ("ISC", "Released under the ISC License.", "isc"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "fee"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache 2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.", "general 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", "general 3"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1.", "lesser 2.1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3.", "lesser 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3.", "affero 3"),
    *((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License",
       f"{kind}general".lower()) for name, kind in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero "))),
    ("BSD", "Released under the BSD License.", "bsd"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution binary"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "eclipse 2.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "attribution 4.0"),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.", f"{kind} 4.0".lower()) for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0.", "cc0 1.0"),
    ("proprietary", "All rights reserved.", "all rights reserved"),
]
#: Words that turn the name of one license into that of another.
_OTHER = {b"lesser", b"affero"}
_STRIP = b".,;:()\"'"


def terms(text: bytes) -> list[bytes]:
    """Words without surrounding punctuation."""
    return [w for w in (t.strip(_STRIP) for t in words(text)) if w]


def align(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """Matched positions of two word lists, rising in both."""
    matched, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, k, j, m = gaps.pop()
        while i < k and j < m and a[i] == b[j]:
            matched.append((i, j))
            i, j = i + 1, j + 1
        while i < k and j < m and a[k - 1] == b[m - 1]:
            k, m = k - 1, m - 1
            matched.append((k, m))
        in_a, in_b = Counter(a[i:k]), Counter(b[j:m])
        place = {w: n for n, w in enumerate(b[j:m], j) if in_b[w] == 1}
        anchors = [(n, place[w]) for n, w in enumerate(a[i:k], i) if in_a[w] == 1 and w in place]
        if not anchors:
            continue
        # Longest increasing subsequence: the smallest end of each length, with links back.
        ends, last, back = [], [], {}
        for pair in anchors:
            at = bisect_left(ends, pair[1])
            ends[at:at + 1], last[at:at + 1] = [pair[1]], [pair]
            back[pair] = last[at - 1] if at else None
        chain, pair = [], last[-1]
        while pair:
            chain.append(pair)
            pair = back[pair]
        matched.extend(chain)
        edges = [(i - 1, j - 1), *reversed(chain), (k, m)]
        gaps.extend((p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if r > p + 1 and s > q + 1)
    return sorted(matched)


_KNOWN = [(name, terms(notice.encode()), set(telling.encode().split())) for name, notice, telling in NOTICES]
_WORDS = {w for _, notice, _ in _KNOWN for w in notice}


def find_notices(text: bytes, coverage: float = COVERAGE) -> list[tuple[str, float, int, int]]:
    """``(license, coverage, first word, last word)`` of the best match of each license in a text.

    The text is read in windows of twice the notice's length that overlap by
    half.  Windows with too few of the notice's words cannot reach the
    coverage and are not aligned.
    """
    tokens = terms(text)
    present = _WORDS.intersection(tokens)
    best: dict[str, tuple[float, int, int]] = {}
    for name, notice, telling in _KNOWN:
        least = coverage * len(notice)
        if not telling <= present or sum(w in present for w in notice) < least:
            continue
        wanted, size = set(notice), len(notice)
        hits = [n for n, w in enumerate(tokens) if w in wanted]
        for start in sorted({max(0, n // size - back) * size for n in hits for back in (0, 1)}):
            window = tokens[start:start + 2 * size]
            if sum((Counter(window) & Counter(notice)).values()) < least:
                continue
            pairs = align(window, notice)
            span = pairs[-1][0] - pairs[0][0] + 1 if pairs else 0
            if not telling <= {notice[j] for _, j in pairs} or _OTHER.difference(notice).intersection(window[pairs[0][0]:pairs[-1][0] + 1]):
                continue
            if len(pairs) >= least and span * coverage <= size:
                best[name] = max(best.get(name, (0.0, 0, 0)), (len(pairs) / size, start + pairs[0][0], start + pairs[-1][0]))
    kept: list[tuple[str, float, int, int]] = []
    for name, (share, first, last) in sorted(best.items(), key=lambda x: (-x[1][0], x[0])):
        if all(last < f or first > z for _, _, f, z in kept):  # similar notices claim the same words
            kept.append((name, share, first, last))
    return sorted(kept)


def license_notices(docs: DataFrame) -> DataFrame:
    """``(doc_id, license, coverage, first_word, last_word)``: each license that a document's text declares.  Null texts declare none."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
        for batch in batches:
            found = [(doc_id, *hit) for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))) for hit in find_notices(text)]
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "license", "coverage", "first_word", "last_word"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, license string, coverage double, first_word long, last_word long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(table(spark, data_dir, "documents"))
