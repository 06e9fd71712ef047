"""Inputs that arrive in an awkward order, form or session."""

import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import data_dir
from termloom.__main__ import main
from termloom.operators.components import connected_components
from termloom.operators.search import bm25_top_k
from termloom.session import checkpoint_root
from termloom.sources import messages, staging
from termloom.sources.tables import read_table_stream
from termloom.streaming.runner import read_batches


def scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


@pytest.fixture()
def kolkata(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_components_of_a_long_chain_a_ring_and_loops(spark):
    chain = [(i * 37 % 1000, (i + 1) * 37 % 1000) for i in range(999)]
    ring = [(2000 + i, 2000 + (i + 1) % 7) for i in range(7)]
    edges = spark.createDataFrame(chain + ring + [(5000, 5000), (None, 1)], "a long, b long")
    got = {r.v: r.label for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1000)} | {2000 + i: 2000 for i in range(7)} | {5000: 5000}


def test_topic_rows_map_to_messages(spark):
    topic = spark.createDataFrame([(bytearray("7 é".encode()), None, "t", 3, 12, 0)],
                                  "value binary, key binary, topic string, partition int, offset long, ms long")
    row = messages.from_kafka(topic.withColumn("timestamp", F.timestamp_millis("ms"))).first()
    assert (row.msg_partition, row.msg_offset, row.value) == (3, 12, "7 é")


def test_lost_output_is_an_error_and_no_input_is_empty(spark):
    with pytest.raises(AnalysisException):
        read_batches(spark, scratch("missing"), "term string").count()
    empty = scratch("tables")
    os.makedirs(f"{empty}/documents.parquet")
    work = scratch("work")
    from termloom.streaming import indexer
    indexer.stage_document_postings(read_table_stream(spark, empty, "documents").select("doc_id", "text"), f"{work}/out", f"{work}/checkpoint")
    assert indexer.staged_document_postings(spark, f"{work}/out").count() == 0


def test_a_cluster_without_a_shared_folder_is_refused():
    settings = {"spark.master": "yarn"}
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda k, d=None: settings.get(k, d)),
                              sparkContext=SimpleNamespace(getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_staged_tables_can_be_removed(spark, monkeypatch):
    monkeypatch.setattr(staging, "_made", [])
    table = staging.stage(spark.range(3), "numbers")
    assert table.count() == 3 and staging.release_staged(spark) == 1
    assert not os.path.exists(table.inputFiles()[0].removeprefix("file://")) if table.inputFiles() else True


def test_best_documents_by_hand(spark):
    weights = spark.createDataFrame([("a", 1, 1.0), ("b", 1, 0.5), ("a", 2, 1.5), ("b", 3, 2.0), ("c", 4, 9.0)], "term string, doc_id long, weight double")
    queries = spark.createDataFrame([(7, ["a", "b", "a"])], "item_id long, tokens array<string>")
    got = bm25_top_k(weights, queries, k=2).orderBy("rank").collect()
    assert [(r.item_id, r.rank, r.doc_id, r.score) for r in got] == [(7, 1, 3, 2.0), (7, 2, 1, 1.5)]


def test_line_forms_keep_their_keys(spark):
    folder, out = data_dir("sf0.001"), scratch("out")
    run = lambda job: main(["run", job, "--data", folder, "--out", f"{out}/{job}", "--format", "lines"])
    assert run("posting_list_lines") == run("document_partitioned_posting_lists") == 0
    lines = spark.read.text(f"{out}/posting_list_lines")
    assert lines.count() == 19_456 and lines.where(~F.col("value").rlike(r"^\([a-z0-9_]+,\[\[")).count() == 0
    assert "shard" in spark.read.text(f"{out}/document_partitioned_posting_lists").columns
    with pytest.raises(SystemExit):
        run("blocked_posting_lists")
