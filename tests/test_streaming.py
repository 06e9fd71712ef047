"""Streams over small hand-made files: restarts, windows, running statistics."""

import datetime as dt
import os
import tempfile
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from termloom.sources.tables import MESSAGES_SCHEMA, read_parquet_stream
from termloom.streaming import indexer as I
from termloom.streaming import upserts as U

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def write_messages(folder, name, rows, mtime):
    table = pa.table({
        "msg_partition": pa.array([r[0] for r in rows], pa.int32()),
        "msg_offset": pa.array([r[1] for r in rows], pa.int64()),
        "ts": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
        "value": pa.array([r[3] for r in rows], pa.string()),
    })
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


# Made-up records: one redelivered copy, one null value, one id-only value, one re-send.
BATCH_1 = [(0, 0, T0, "9 To be, or not to be"), (0, 1, T0, None)]
BATCH_2 = [(1, 0, T0, "10 Be quick!"), (0, 0, T0, "9 To be, or not to be"), (1, 1, T0, "42")]
BATCH_3 = [(0, 2, T0, "100 not-to be"), (1, 2, T0 + dt.timedelta(hours=1), "10 Be quick!")]


def test_stream_restart_emits_each_tuple_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    now = time.time() - 100
    write_messages(folder, "a.parquet", BATCH_1, now)
    write_messages(folder, "b.parquet", BATCH_2, now + 1)
    stream = read_parquet_stream(spark, folder, MESSAGES_SCHEMA, max_files_per_trigger=1)
    I.stage_messages(stream, f"{work}/out", f"{work}/ck", form="tuple_lines")
    first = Counter(tuple(r) for r in I.staged_tuple_lines(spark, f"{work}/out").collect())
    assert first == Counter({("to", 9, 2, 6): 1, ("be", 9, 2, 6): 1, ("or", 9, 1, 6): 1, ("not", 9, 1, 6): 1,
                             ("be", 10, 1, 2): 1, ("quick", 10, 1, 2): 1})
    write_messages(folder, "c.parquet", BATCH_3, now + 2)
    stream = read_parquet_stream(spark, folder, MESSAGES_SCHEMA, max_files_per_trigger=1)
    I.stage_messages(stream, f"{work}/out", f"{work}/ck", form="tuple_lines")
    final = Counter(tuple(r) for r in I.staged_tuple_lines(spark, f"{work}/out").collect())
    want = first + Counter({("notto", 100, 1, 2): 1, ("be", 100, 1, 2): 1, ("be", 10, 1, 2): 1, ("quick", 10, 1, 2): 1})
    assert final == want
    rejects = [tuple(r) for r in I.staged_rejects(spark, f"{work}/out").collect()]
    assert rejects == [(0, 1, None, "null_value")]


def test_document_stream_equals_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    now = time.time() - 100
    docs = [(1, "a b a"), (2, None), (3, "b c"), (4, "!!!"), (5, "A a")]
    for i in range(0, len(docs), 2):
        part = docs[i:i + 2]
        table = pa.table({"doc_id": pa.array([d[0] for d in part], pa.int64()), "text": [d[1] for d in part]})
        path = os.path.join(folder, f"{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (now + i, now + i))
    stream = read_parquet_stream(spark, folder, "doc_id bigint, text string")
    I.stage_document_postings(stream, f"{work}/p", f"{work}/ck")
    I.stage_document_postings(read_parquet_stream(spark, folder, "doc_id bigint, text string"), f"{work}/p", f"{work}/ck")
    got = Counter(tuple(r) for r in I.staged_document_postings(spark, f"{work}/p").collect())
    assert got == Counter({("a", 1, 2, 3): 1, ("b", 1, 1, 3): 1, ("b", 3, 1, 2): 1, ("c", 3, 1, 2): 1, ("a", 5, 2, 2): 1})


def test_bounded_dedup_collapses_copies_within_the_delay(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    now = time.time() - 100
    write_messages(folder, "a.parquet", BATCH_1, now)
    write_messages(folder, "b.parquet", BATCH_2, now + 1)
    stream = read_parquet_stream(spark, folder, MESSAGES_SCHEMA, max_files_per_trigger=1)
    I.stage_messages(stream, f"{work}/out", f"{work}/ck", form="tuple_lines", dedup_within="1 hour")
    got = Counter(tuple(r) for r in I.staged_tuple_lines(spark, f"{work}/out").collect())
    assert got[("to", 9, 2, 6)] == 1 and got[("be", 10, 1, 2)] == 1


def _decode(postings):
    ids, total = [], 0
    for p in postings:
        total += p.gap
        ids.append(total)
    return ids


def _message_stream(spark, folder):
    return read_parquet_stream(spark, folder, MESSAGES_SCHEMA, max_files_per_trigger=1)


def test_upserts_keep_only_current_documents_across_runs(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    now, hour = time.time() - 100, dt.timedelta(hours=1)

    def state():
        U.upsert_documents(_message_stream(spark, folder), f"{work}/out", f"{work}/ck", index=True, buckets=3)
        docs = {r.doc_id: (r.tokens, r.msg_offset) for r in U.current_documents(spark, f"{work}/out").collect()}
        return docs, sorted(tuple(r)[:2] for r in U.current_postings(spark, f"{work}/out").collect())

    # Made-up records: 7 is replaced and then emptied, 8 gets an older version late, 9 stays.
    write_messages(folder, "a.parquet", [(0, 0, T0, "7 old words"), (0, 1, T0 + hour, "8 new"), (0, 2, T0, None)], now)
    write_messages(folder, "b.parquet", [(0, 3, T0 + hour, "7 words"), (0, 4, T0, "8 stale"), (0, 1, T0 + hour, "8 new"), (0, 5, T0, "9 kept")], now + 1)
    assert state() == ({7: (["words"], 3), 8: (["new"], 1), 9: (["kept"], 5)}, [("kept", 9), ("new", 8), ("words", 7)])
    write_messages(folder, "c.parquet", [(0, 6, T0 + 2 * hour, "7")], now + 2)
    want = {7: ([], 6), 8: (["new"], 1), 9: (["kept"], 5)}, [("kept", 9), ("new", 8)]
    assert state() == want and state() == want  # the last run finds nothing new
