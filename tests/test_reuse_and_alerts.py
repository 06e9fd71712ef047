"""Shared passages, excerpts and search alerts against plain Python on small made-up inputs."""

import random
import re
import tempfile
from collections import Counter

import pytest

from termloom.operators.passages import shared_passages
from termloom.operators.snippets import with_excerpts

LINES = "path string, line_no long, text string"


def tokens(text):
    return re.findall("[a-z0-9_]+", re.sub(r"[^a-z0-9_ \t\n\r\f]", "", text.lower()))


def brute_passages(files):
    words = {path: [(w, n) for n, text in lines for w in tokens(text or "")] for path, lines in files.items()}
    grams = {path: [tuple(w for w, _ in ws[i:i + 10]) for i in range(len(ws) - 9)] for path, ws in words.items()}
    found = []
    for path, ws in words.items():
        others = [{p for p in files if p != path and g in set(grams[p])} for g in grams[path]]
        shared = [any(others[j] for j in range(max(0, i - 9), min(i + 1, len(others)))) for i in range(len(ws))]
        for i, yes in enumerate(shared):
            if yes and not (i and shared[i - 1]):
                end = next((j for j in range(i, len(ws)) if not shared[j]), len(ws))
                found.append((path, i, end - i, ws[i][1], ws[end - 1][1], min(p for o in others[i:end - 9] for p in o)))
    return found


@pytest.mark.parametrize("block", [7, 64, 4096])
def test_passages_are_found_across_line_and_block_ends(spark, block):
    rng = random.Random(1)
    word = lambda: f"w{rng.randrange(5000)}"
    chapters = [[word() for _ in range(n)] for n in (9, 10, 11, 40, 150)]
    files = {}
    for path in "dbca":
        text = []
        for _ in range(12):
            text += [word() for _ in range(rng.choice([0, 1, 30]))] + rng.choice(chapters)
        lines, n = [], 0
        while text:
            n += rng.randrange(1, 4)
            cut = rng.choice([0, 1, 5, 12, 90])
            lines.append((n, rng.choice([" ", ", ", "\t"]).join(w.upper() if rng.random() < 0.1 else w for w in text[:cut]) + rng.choice(["", "\r", " -"])))
            text = text[cut:]
        files[path] = lines
    again = [word() for _ in range(12)]
    files["alone"] = [(1, " ".join(again)), (2, None), (5, " ".join(again))]  # repeats only itself
    rows = [(path, *line) for path, lines in files.items() for line in lines] + [(None, 1, " ".join(chapters[4]))]
    got = shared_passages(spark.createDataFrame(rows, LINES).repartition(3), block).collect()
    assert Counter(map(tuple, got)) == Counter(brute_passages(files))
    assert "alone" not in {r.path for r in got} and got


def test_passages_of_an_empty_corpus(spark):
    assert shared_passages(spark.createDataFrame([], LINES)).count() == 0


def test_excerpts_show_most_query_words_first(spark):
    rng = random.Random(2)
    rows = []
    for i in range(80):
        pieces = [rng.choice(["a", "B,", "c-", "d", "--", "é", "x\x0by", "e_1", *"mnopqrst"]) + rng.choice([" ", "\n", " \t", "\r\n"]) for _ in range(rng.choice([1, 4, 5, 6, 60]))]
        rows.append((i, " \n" + "".join(pieces), rng.sample(["a", "b", "c", "d", "e_1", "xy"], 3)))
    rows += [(100, None, ["a"]), (101, "", ["a"]), (102, "-- é", ["a"])]
    got = {r.id: r for r in with_excerpts(spark.createDataFrame(rows, "id long, text string, terms array<string>"), length=5).collect()}
    for i, text, terms in rows:
        words = tokens(text or "")
        if not words:
            assert i not in got
            continue
        counts = [len(set(words[s:s + 5]) & set(terms)) for s in range(max(1, len(words) - 4))]
        r = got[i]
        assert (r.n_terms, r.start) == (max(counts), counts.index(max(counts)))
        assert tokens(r.snippet) == words[r.start:r.start + 5] and r.snippet in text and r.snippet == r.snippet.strip(" \t\n\r\f")
