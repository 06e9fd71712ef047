"""Merkle proofs against trees built whole."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from termloom.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size int, place string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def whole_tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([h(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def proof(levels, place):
    for level in levels[:-1]:
        yield place % 2, level[place ^ 1] if place ^ 1 < len(level) else None
        place //= 2


def leaf(row) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def brute_manifest(rows) -> Counter:
    by_lang = defaultdict(list)
    for r in rows:
        by_lang[r[2]].append(r)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    for group in by_lang.values():
        group.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {x: whole_tree([leaf(r) for r in by_lang[x]]) for x in langs}
    top = whole_tree([trees[x][-1][0] for x in langs])
    want: Counter = Counter()
    for nth, lang in enumerate(langs):
        for i, r in enumerate(by_lang[lang]):
            path = [*proof(trees[lang], i), *proof(top, nth)]
            changed = r[0] is not None and crc32(str(r[0]).encode()) % 7 == 0 and r[3] is not None
            found = leaf((*r[:3], r[3] + 1, r[4])) if changed else leaf(r)
            for right, other in path:
                found = h(found) if other is None else h(other, found) if right else h(found, other)
            root = top[-1][0]
            want[r[0], leaf(r), trees[lang][-1][0], root, h(*(o for _, o in path if o)), found, found == root] += 1
    return want


@pytest.mark.parametrize("tier", [3, 12])
def test_proofs_equal_whole_trees(spark, tier):
    rng = random.Random(tier)
    rows = [(i * 3, "ab"[i % 2], rng.choice(["en", "en", "en", "de", "fr", None]), i, f"Text é {i}", 1, "clash") for i in range(300)]
    rows += [(None, None, None, None, None, None, None), (5000, "a", "one", 4, "alone", 1, "x"), (3, "a", "en", None, "", 1, "x"), rows[7], rows[7]]
    got = merkle.verified_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), tier)
    assert Counter(map(tuple, got.collect())) == brute_manifest(rows)


def test_one_row_and_no_rows(spark):
    row = (1, None, "en", 3, "one", 1, "x")
    assert Counter(map(tuple, merkle.verified_rows(spark.createDataFrame([row], SCHEMA)).collect())) == brute_manifest([row])
    assert merkle.verified_rows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_missing_nodes_are_enough_and_all_needed():
    levels = whole_tree([h(str(i)) for i in range(21)])
    for places in ([0], [20], [3, 4, 5], [0, 7, 16], range(21)):
        asked = merkle.missing_nodes(places, 21)
        nodes = {at: levels[at[0]][at[1]] for at in asked} | {(0, p): levels[0][p] for p in places}
        merkle.derive(nodes, 21)
        assert nodes[5, 0] == levels[5][0]
        for p in places:
            assert merkle.siblings(nodes, p, 21) == list(proof(levels, p))
        for left_out in asked:
            with pytest.raises(KeyError):
                merkle.derive({at: d for at, d in nodes.items() if at in asked and at != left_out or at[0] == 0 and at[1] in places}, 21)
