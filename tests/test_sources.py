"""Parsers and readers: messages, posting tuples, line corpora and text files."""

import os
import tempfile
from termloom.sources.messages import parse_id_prefixed, parse_messages

SCHEMA = "msg_partition int, msg_offset bigint, ts timestamp, value string"


def test_message_ids_and_rejects(spark):
    values = [None, "", "!!!", "42", "-7 x", "1.5 x", "!!! 5 x", "007 x", "abc x", "2147483648 x",
              "99999999999999999999 x", "\t8 y"]
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], SCHEMA)
    got = {r.value: (r.doc_id, r.reason, r.doc_len) for r in parse_messages(df).collect()}
    assert got[None][1] == "null_value"
    assert got[""][1] == "no_token" and got["!!!"][1] == "no_token"
    assert got["42"] == (42, None, 0)
    assert got["-7 x"][0] == 7 and got["1.5 x"][0] == 15 and got["!!! 5 x"][0] == 5
    assert got["007 x"][0] == 7
    assert got["abc x"][1] == "bad_id"
    assert got["2147483648 x"] == (2147483648, None, 1)
    assert got["99999999999999999999 x"][1] == "bad_id"
    assert got["\t8 y"] == (8, None, 1)


def test_id_prefixed_lines(spark):
    values = ["-7 To be", "1.5 x", " 5 x", "+3 a\x0bb", "42", None]
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], SCHEMA)
    got = {r.value: (r.doc_id, r.tokens, r.reason) for r in parse_id_prefixed(df).collect()}
    assert got["-7 To be"] == (-7, ["to", "be"], None)
    assert got["1.5 x"][2] == "bad_id" and got[" 5 x"][2] == "bad_id"
    assert got["+3 a\x0bb"] == (3, ["a", "b"], None)
    assert got["42"] == (42, [], None)
    assert got[None][2] == "null_value"


LINES = ["To be, or not to be", "", "  That is it.", "1603", "   ", "Be it so", "so be it"]


def test_published_lines_keep_the_order_of_their_file(spark):
    from termloom.sources.messages import in_file_order

    rows = [(f"file{f}", n, f"file{f} {n:04d}") for n in range(200) for f in range(9)]
    records = in_file_order(spark.createDataFrame(rows, "path string, line_no long, value string").repartition(6), 4)
    sent = records.rdd.glom().collect()  # each task's records in the order it writes them
    assert sorted(r.value for task in sent for r in task) == sorted(v for *_, v in rows)
    places = {}
    for task, found in enumerate(sent):
        for r in found:
            places.setdefault(r.value.split()[0], []).append((task, r.partition, r.value))
    assert all(seen == sorted(seen) and len({p[:2] for p in seen}) == 1 for seen in places.values())
