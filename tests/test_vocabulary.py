"""Spelling suggestions against a comparison of all pairs, and lookups in one stored index."""

import os
import random
import tempfile

from termloom.operators.edits import suggestions
from termloom.plans.vocabulary import lookup, write_index


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    swap = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    return len(differ) == 1 or swap


def test_suggestions_equal_all_pairs_comparison(spark):
    rng = random.Random(9)
    terms = {"".join(rng.choice("ab_1") for _ in range(rng.randrange(1, 7))): rng.randrange(1, 9) for _ in range(400)}
    terms |= {"x" * 3000: 1, "x" * 2999 + "y": 2}
    want = set()
    for t, n in terms.items():
        near = sorted((-m, o) for o, m in terms.items() if m > n and one_edit(t, o))
        if near:
            want.add((t, n, near[0][1], -near[0][0]))
    got = suggestions(spark.createDataFrame(list(terms.items()), "term string, doc_freq long")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_one_stored_index_answers_several_lists_of_terms(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "index")
    lists = spark.createDataFrame([("a", [(1, 2, 3)]), ("b", [(4, 1, 9), (2, 1, 5)])], "term string, postings array<struct<gap:long,tf:long,doc_len:long>>")
    write_index(lists, path)
    ask = lambda *terms: {r.term: (r.doc_freq, len(r.postings)) for r in lookup(spark.read.parquet(path), spark.createDataFrame([(t,) for t in terms], "term string")).collect()}
    assert ask("b", "b", "none") == {"b": (2, 2), "none": (0, 0)}
    assert ask("a") == {"a": (1, 1)}


def test_suggestions_broadcast_no_vocabulary(spark):
    frequencies = spark.createDataFrame([("abc", 1), ("abd", 2)], "term string, doc_freq long")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "frequencies")
    frequencies.write.parquet(path)
    found = suggestions(spark.read.parquet(path))
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("abc", 1, "abd", 2)]
