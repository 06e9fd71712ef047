"""What the jobs shuffle and how they spread over tasks: both must suit tables of any size."""

import re

import numpy as np
import pytest

from compare import data_dir
from termloom.operators import lists as L
from termloom.operators import passages, search
from termloom.plans import retrieval, vocabulary

POSTINGS = "term string, doc_id long, tf long, doc_len long"


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [L.gap_encoded_lists, L.string_order_lists, L.index_entries])
def test_postings_are_shuffled_once(spark, build):
    plan = plan_of(build(spark.createDataFrame([("a", 10, 1, 2), ("a", 9, 1, 1)], POSTINGS)))
    assert plan.count("Exchange") == 1


def test_tasks_that_score_documents_grow_with_the_collection(spark, monkeypatch):
    monkeypatch.setattr(search, "PAIRS_PER_TASK", 10)
    weights = spark.createDataFrame([("a", i, 1.0) for i in range(100)], "term string, doc_id long, weight double")
    queries = spark.createDataFrame([(1, ["a"]), (2, ["a", "b"])], "item_id long, tokens array<string>")
    best = search.bm25_top_k(weights, queries, k=2, n_docs=100)
    assert re.search(r"hashpartitioning\(doc_id#\d+L, 21\)", plan_of(best))
    assert sorted((r.item_id, r.rank, r.doc_id) for r in best.collect()) == [(1, 1, 0), (1, 2, 1), (2, 1, 0), (2, 2, 1)]


def test_searched_postings_are_scored_from_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(search, "DOCS_PER_TASK", 10)
    monkeypatch.setattr(search, "UNSORTED_PARTITIONS", 13)
    monkeypatch.setattr(search, "PAIRS_PER_TASK", 100)
    plan = plan_of(retrieval.bm25_search_benchmark(spark, data_dir("sf0.001")))
    scored, parts = [int(n) for n in re.findall(r"Exchange hashpartitioning\(doc_id#\d+L, (\d+)\)", plan)]
    assert parts == 13 and scored > 13


def test_tasks_that_sort_postings_grow_with_the_index(spark, monkeypatch):
    monkeypatch.setattr(L, "POSTINGS_PER_TASK", 10)
    postings = spark.createDataFrame([(f"t{i % 7}", i, 1, 1) for i in range(300)], POSTINGS)
    lists = L.gap_encoded_lists(postings, n_postings=300)
    assert re.search(r"hashpartitioning\(term#\d+, 31\)", plan_of(lists))
    assert sorted((r.term, len(r.postings)) for r in lists.collect()) == sorted((f"t{i}", len(range(i, 300, 7))) for i in range(7))


def test_bigrams_are_dealt_out_before_they_are_counted(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "BIGRAM_DOCS_PER_TASK", 1)
    plan = plan_of(retrieval.frequent_bigrams(spark, data_dir("sf0.001")))
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(term#\d+, (\d+)\)", plan)]
    assert len(tasks) == 1 and tasks[0] > 50


def test_ten_tokens_travel_as_numbers(spark):
    rows = [(path, i, f"w{i} x{i} y{i} z{i}") for path in "ab" for i in range(9)]
    grams = []

    def seen(marks, runs=passages._runs):
        grams.append(plan_of(marks))
        return runs(marks)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(passages, "_runs", seen)
        found = passages.shared_passages(spark.createDataFrame(rows, "path string, line_no long, text string")).collect()
    assert sorted(map(tuple, found)) == [("a", 0, 36, 0, 8, "b"), ("b", 0, 36, 0, 8, "a")]
    assert grams[0].count("Exchange") == 1 and "path" not in grams[0].split("FileScan")[0]


def test_a_lookup_moves_only_the_lists_asked_for(spark, tmp_path):
    lists = [(f"t{i}", [(i, 1, i)]) for i in range(5000)]
    spark.createDataFrame(lists, "term string, postings array<struct<gap:long,tf:long,doc_len:long>>").write.parquet(str(tmp_path / "index"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        found = vocabulary.lookup(spark.read.parquet(str(tmp_path / "index")), spark.createDataFrame([("t7",), ("none",), ("t7",)], "term string"))
        assert "BroadcastHashJoin" in plan_of(found)
        assert sorted((r.term, r.doc_freq) for r in found.collect()) == [("none", 0), ("t7", 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
