"""Postings, lists and deltas on three small messages, checked by hand."""

from collections import Counter

import pytest

from termloom.functions.encoding import posting_list_line, vbyte_length
from termloom.operators import lists as L
from termloom.operators import postings as P
from termloom.sources.messages import accepted_documents, parse_messages

MESSAGES = ["9 To be, or not to be", "10 Be quick!", "100 not-to be"]


@pytest.fixture(scope="module")
def postings(spark):
    msgs = spark.createDataFrame(
        [(0, i, None, v) for i, v in enumerate(MESSAGES)],
        "msg_partition int, msg_offset bigint, ts timestamp, value string",
    )
    docs = accepted_documents(parse_messages(msgs)).select("doc_id", "tokens", "doc_len")
    return P.postings_from_tokens(docs)


def test_postings_and_occurrences(postings):
    got = Counter(tuple(r) for r in P.posting_occurrences(postings).collect())
    want = Counter([
        ("to", 9, 2, 6), ("be", 9, 2, 6), ("or", 9, 1, 6), ("not", 9, 1, 6), ("to", 9, 2, 6), ("be", 9, 2, 6),
        ("be", 10, 1, 2), ("quick", 10, 1, 2), ("notto", 100, 1, 2), ("be", 100, 1, 2),
    ])
    assert got == want
    assert Counter(tuple(r) for r in postings.collect()) == Counter(set(want))


def lines_of(df):
    return {r.term: r.line for r in df.select("term", posting_list_line("term", "postings").alias("line")).collect()}


def test_per_occurrence_lists_in_numeric_order(postings):
    lines = lines_of(L.gap_encoded_lists(P.posting_occurrences(postings), block_size=64))
    assert lines == {
        "be": "(be,[[9, 2, 6], [0, 2, 6], [1, 1, 2], [90, 1, 2]])",
        "not": "(not,[[9, 1, 6]])",
        "notto": "(notto,[[100, 1, 2]])",
        "or": "(or,[[9, 1, 6]])",
        "quick": "(quick,[[10, 1, 2]])",
        "to": "(to,[[9, 2, 6], [0, 2, 6]])",
    }


def test_string_order_and_per_document_lists(postings):
    per_occ = lines_of(L.string_order_lists(P.posting_occurrences(postings)))
    assert per_occ["be"] == "(be,[[10, 1, 2], [90, 1, 2], [-91, 2, 6], [0, 2, 6]])"
    per_doc = lines_of(L.gap_encoded_lists(postings, block_size=32))
    assert per_doc["be"] == "(be,[[9, 2, 6], [1, 1, 2], [90, 1, 2]])"


def test_index_entries_and_blocks(postings):
    entries = {r.term: r.doc_freq for r in L.index_entries(postings).collect()}
    assert entries["be"] == 3 and all(v == 1 for k, v in entries.items() if k != "be")
    blocks = {(r.term, r.block): [tuple(p) for p in r.postings] for r in L.blocked_lists(postings, block_size=8).collect()}
    assert blocks[("be", 1)] == [(1, 2, 6), (1, 1, 2)]
    assert blocks[("be", 12)] == [(4, 1, 2)]


def test_flat_gaps_cross_blocks(spark):
    rows = [("t", d, 1, 1) for d in (3, 5, 17, 40, 41, 200)] + [("u", 7, 1, 1)]
    df = spark.createDataFrame(rows, "term string, doc_id bigint, tf bigint, doc_len bigint")
    got = {(r.term, r.doc_id): r.gap for r in L.flat_gap_postings(df, block_size=16).collect()}
    assert got == {("t", 3): 3, ("t", 5): 2, ("t", 17): 12, ("t", 40): 23, ("t", 41): 1, ("t", 200): 159, ("u", 7): 7}


def test_vbyte_lengths(spark):
    values = [0, 1, 127, 128, 16383, 16384, -1, (1 << 63) - 1]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r.b for r in df.select(vbyte_length("v").alias("b")).collect()]
    assert got == [1, 1, 1, 2, 2, 3, 10, 9]
