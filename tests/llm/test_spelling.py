"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter
from zlib import crc32

import numpy as np

from termloom.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_variants(rows) -> Counter:
    counts: Counter = Counter()
    for doc_id, text, *_ in rows:
        run = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            elif run:
                mark = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
                counts[run if mark % 199 else run[:mark % len(run)] + run[mark % len(run) + 1:]] += 1
                run = ""
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return Counter((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items())


def test_variants_equal_all_pairs_comparison(spark):
    rng = random.Random(7)
    stems = ["straße", "Éclair", "banana", "letter", "lettre", "aaaaaa", "garçon", "ÿÿÿÿÿÿ"]
    words = []
    for stem in stems:
        for step in range(5):  # each step is rarer than the one before, so forms make chains
            words += [stem] * (5 * 6 ** (4 - step) // 4 + 5)
            at = rng.randrange(len(stem))
            stem = rng.choice([stem[:at] + "xé"[step % 2] + stem[at:], stem[:at] + "q" + stem[at + 1:], stem + "a"])
    rng.shuffle(words)
    rows = [(i, rng.choice([" ", "\n", "1", "_", "--"]).join(words[i * 40:i * 40 + 40]), "clash", 1) for i in range(len(words) // 40 + 1)]
    rows += [(None, "letter Letter LETTER letter", None, None), (3, None, None, None), (4, "", None, None), (5, "a1b", None, None), rows[0], rows[0]]
    rows += [(900 + i, "z" * 20_000 + " " + "z" * 19_999, "long", 0) for i in range(6)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    want = brute_variants(rows)
    assert Counter((r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_variants_of_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbourhood_holds_every_edit():
    rng = np.random.default_rng(3)
    word = rng.integers(1, spelling.SYMBOLS + 1, 7).astype(np.uint64)
    edits = [word] + [np.delete(word, i) for i in range(7)]
    for symbol in range(1, spelling.SYMBOLS + 1):
        edits += [np.insert(word, i, symbol) for i in range(8)] + [np.concatenate([word[:i], [np.uint64(symbol)], word[i + 1:]]) for i in range(7)]
    want = {int(spelling.reduced_hash(e.astype(np.uint64)[None])[0]) for e in edits}
    assert set(map(int, spelling.neighbourhood(word[None])[0])) == want
