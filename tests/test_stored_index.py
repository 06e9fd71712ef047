"""Stored forms of the index against plain Python on small made-up inputs."""

import datetime as dt
import math
import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest

from termloom.functions.encoding import gap_encode
from termloom.operators.blocks import blocks_between, compressed_blocks, decode_numbers, decompressed, encode_numbers, postings_between, write_blocks
from termloom.operators.lists import posting_lists
from termloom.operators.periods import daily_summaries, period_statistics
from termloom.operators.positions import word_positions, words_within
from termloom.operators.term_shards import balanced_ranges, write_shards
from termloom.operators.wildcards import expand, write_grams
from termloom.streaming.segments import add_day, read_segments, segments

POSTINGS = "term string, doc_id long, tf long, doc_len long"


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def postings(spark):
    rng = random.Random(2)
    rows = [(t, d, rng.randrange(1, 400), rng.randrange(400, 70_000)) for t, share in (("the", 0.9), ("rare", 0.01), ("some_1", 0.3)) for d in range(-50, 1500)
            if rng.random() < share]
    return rows + [("last", 2**62, 1, 1)], spark.createDataFrame(rows + [("last", 2**62, 1, 1)], POSTINGS).repartition(4)


def test_variable_byte_numbers():
    assert encode_numbers(np.array([300]))[0].tobytes() == b"\xac\x02" and encode_numbers(np.array([0]))[0].tobytes() == b"\0"
    assert len(encode_numbers(np.array([-1]))[0]) == 10
    numbers = np.array([0, 127, 128, -1, -(2**63), 2**63 - 1, *(2**k for k in range(63))])
    assert decode_numbers(encode_numbers(numbers)[0]).tolist() == numbers.tolist() and decode_numbers(b"").tolist() == []


def test_blocks_decode_to_their_postings_and_lookups_open_few(spark, postings, folder):
    rows, table = postings
    write_blocks(compressed_blocks(table), f"{folder}/blocks")
    stored = spark.read.parquet(f"{folder}/blocks")
    assert Counter(map(tuple, decompressed(stored).collect())) == Counter(rows)
    assert {r.n_postings for r in stored.where("term = 'the'").orderBy("block").collect()[:-1]} == {128}
    want = sorted(r for r in rows if r[0] == "the" and 700 <= r[1] <= 720)
    assert sorted(map(tuple, postings_between(stored, "the", 700, 720).collect())) == want
    assert blocks_between(stored, "the", 700, 720).count() <= 2
    assert compressed_blocks(table.limit(0)).count() == 0


def test_shards_are_balanced_and_stored_apart(spark, folder):
    rng = random.Random(3)
    counts = {f"t{i:03d}": rng.choice([1, 1, 2, 40]) for i in range(300)}
    table = spark.createDataFrame([(t, d, 1, 1) for t, n in counts.items() for d in range(n)], POSTINGS)
    ranges = balanced_ranges(spark.createDataFrame(list(counts.items()), "term string, doc_freq long").repartition(5), 7)
    found = ranges.orderBy("shard").collect()
    write_shards(table, ranges, f"{folder}/shards")
    stored = {r.shard: (r.a, r.b, r.n) for r in spark.read.parquet(f"{folder}/shards").groupBy("shard").agg({"*": "count"}).withColumnRenamed("count(1)", "n").join(
        spark.read.parquet(f"{folder}/shards").groupBy("shard").agg({"term": "min"}).toDF("shard", "a"), "shard").join(
        spark.read.parquet(f"{folder}/shards").groupBy("shard").agg({"term": "max"}).toDF("shard", "b"), "shard").collect()}
    assert {r.shard: (r.first_term, r.last_term, r.n_postings) for r in found} == stored
    assert [r.shard for r in found] == list(range(len(found))) and max(r.n_postings for r in found) <= sum(counts.values()) / 7 + 40
    assert balanced_ranges(table.selectExpr("term", "tf as doc_freq").limit(0), 7).count() == 0


def test_wildcards_equal_a_search_of_all_terms(spark, folder):
    rng = random.Random(4)
    terms = {"".join(rng.choice("ab_1") for _ in range(rng.randrange(1, 8))) for _ in range(300)}
    write_grams(spark.createDataFrame([(t, len(t)) for t in terms], "term string, doc_freq long"), f"{folder}/grams")
    patterns = ["a*", "*", "*b", "a*b", "ab*_1", "*a_*b*", "ab1", "a**b", "_*_", "zz*", "*zz*", "aa*aa"]
    asked = spark.createDataFrame([(p,) for p in [*patterns, None, "a*"]], "pattern string")
    got = Counter(map(tuple, expand(spark.read.parquet(f"{folder}/grams"), asked).collect()))
    assert got == Counter((p, t, len(t)) for p in patterns for t in terms if re.fullmatch(p.replace("*", ".*"), t))


def test_near_words_equal_a_comparison_of_all_positions(spark):
    rng = random.Random(5)
    docs = [[rng.choice("aaabcdefghij") for _ in range(rng.randrange(60))] for _ in range(40)]
    rows = [(t, d, [i for i, w in enumerate(words) if w == t]) for d, words in enumerate(docs) for t in set(words)]
    pairs = [("a", "b"), ("c", "d"), ("a", "none"), ("e", "j")]
    got = words_within(spark.createDataFrame(rows, "term string, doc_id long, positions array<long>"), spark.createDataFrame(pairs, "word_a string, word_b string"), 3)
    want = {}
    for d, words in enumerate(docs):
        for a, b in pairs:
            near = [abs(i - j) for i, x in enumerate(words) for j, y in enumerate(words) if (x, y) == (a, b)]
            if near and min(near) <= 3:
                want[a, b, d] = min(near)
    assert {(r.word_a, r.word_b, r.doc_id): r.distance for r in got.collect()} == want


def test_segments_grow_merge_and_resume(spark, folder):
    rng = random.Random(6)
    days = [dt.date(2026, 1, 30) + dt.timedelta(days=2 * i) for i in range(7)]
    rows = {day: [(rng.choice("abc"), rng.randrange(1000), 1, rng.randrange(9)) for _ in range(30)] for day in days}
    for i, day in enumerate(days):
        table = spark.createDataFrame(rows[day], POSTINGS)
        before = {name: os.stat(f"{folder}/{name}").st_mtime_ns for name in os.listdir(folder)}
        unfinished = f"{folder}/{day}_{day}_1"
        if i in (0, 2):  # what a run that was stopped leaves behind
            os.makedirs(unfinished)
        add_day(table, folder, day)
        add_day(table, folder, day)
        assert all(os.stat(f"{folder}/{name}").st_mtime_ns == time for name, time in before.items())
        assert [s.n_days for s in segments(spark, folder)] == [1 << k for k in reversed(range(4)) if i + 1 >> k & 1]
    stored = read_segments(spark, folder).collect()
    assert {(r.first_day, r.last_day, r.n_days) for r in stored} == {(days[0], days[3], 4), (days[4], days[5], 2), (days[6], days[6], 1)}
    decoded = [(r.term, sum(p.gap for p in r.postings[:i + 1]), q.tf, q.doc_len) for r in stored for i, q in enumerate(r.postings)]
    assert Counter(decoded) == Counter(p for day in days for p in rows[day])
    first = posting_lists(spark.createDataFrame([p for day in days[:4] for p in rows[day]], POSTINGS)).withColumn("postings", gap_encode("postings"))
    assert {r.term: r.postings for r in first.collect()} == {r.term: r.postings for r in stored if r.n_days == 4}


def test_period_figures_come_within_their_error(spark):
    rng = random.Random(7)
    rows = [(dt.datetime(2026, 1, 1 + int(rng.random() ** 2 * 5), rng.randrange(24)), [f"w{int(rng.paretovariate(0.4)) % 9000}" for _ in range(rng.randrange(40))]) for _ in range(3000)]
    table = spark.createDataFrame([(ts, words, len(words)) for ts, words in rows], "ts timestamp, tokens array<string>, doc_len long")
    asked = [(dt.date(2026, 1, a), dt.date(2026, 1, b)) for a in range(1, 6) for b in range(a, 6)]
    found = period_statistics(daily_summaries(table), spark.createDataFrame(asked, "first_day date, last_day date")).collect()
    assert len(found) == len(asked)
    for r in found:
        inside = [words for ts, words in rows if r.first_day <= ts.date() <= r.last_day]
        lengths, n = sorted(map(len, inside)), len(inside)
        assert (r.n_docs, r.n_tokens) == (n, sum(lengths))
        assert r.n_terms == pytest.approx(len({w for words in inside for w in words}), rel=0.05)
        for p, value in ((0.5, r.median_len), (0.99, r.p99_len)):
            at = [i + 1 for i, x in enumerate(lengths) if x == value]
            assert at and at[0] - 0.01 * n - 1 <= p * n <= at[-1] + 0.01 * n + 1


def test_positions_of_a_very_long_document(spark):
    # Made-up texts; the long one has 200,000 different words.
    texts = [(1, "B a, b"), (2, None), (3, "- !"), (4, " ".join(f"w{i}" for i in range(200_000)) + " w7")]
    got = word_positions(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.where("doc_id < 4").collect()) == [("a", 1, 3, [1]), ("b", 1, 3, [0, 2])]
    long = {r.term: r.positions for r in got.where("doc_id = 4 and doc_len = 200001").collect()}
    assert len(long) == 200_000 and long["w7"] == [7, 200_000] and long["w199999"] == [199_999]


def test_near_words_give_one_row_for_each_document(spark):
    # Made-up positions: document 1 is stored twice, document 2 is long and full of both words.
    rows = [("a", 1, [0, 9]), ("b", 1, [4])] * 2 + [("a", 2, list(range(0, 400_000, 2))), ("b", 2, list(range(1, 400_000, 2)))]
    positions = spark.createDataFrame(rows, "term string, doc_id long, positions array<long>")
    got = words_within(positions, spark.createDataFrame([("a", "b")], "word_a string, word_b string"))
    assert sorted(tuple(r) for r in got.collect()) == [("a", "b", 1, 4), ("a", "b", 2, 1)]
