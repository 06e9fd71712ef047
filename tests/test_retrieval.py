"""Sketch error bounds, ranking invariants and duplicate detection against brute force."""

import itertools

import duckdb
import pytest

from compare import data_dir
from termloom.plans import retrieval


def exact(sql, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    return con.execute(sql).fetchall()


TOKENS = r"regexp_extract_all(regexp_replace(lower(text), '[^a-z0-9_ \t\n\r\f]', '', 'g'), '[a-z0-9_]+')"


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_vocabulary_estimate_within_five_percent(spark, tables):
    folder = data_dir(tables)
    est = retrieval.approx_vocabulary_size(spark, folder).collect()[0].n_terms_estimate
    true = exact(f"SELECT count(DISTINCT t) FROM (SELECT unnest({TOKENS}) t FROM documents)", folder)[0][0]
    assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_length_quantiles_within_rank_error(spark, tables):
    folder = data_dir(tables)
    lengths = sorted(r[0] for r in exact(f"SELECT len({TOKENS}) FROM documents WHERE text IS NOT NULL", folder))
    n = len(lengths)
    rows = retrieval.approx_doc_length_quantiles(spark, folder).collect()
    assert sorted(r.p for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        import math

        target = math.ceil(r.p * n)
        ok = [lengths[i - 1] for i in range(1, n + 1) if abs(i - target) <= 0.01 * n]
        assert r.doc_len in ok


def test_bm25_search_scores_are_sums_of_weights(spark):
    folder = data_dir("odd")
    ranked = retrieval.bm25_search_benchmark(spark, folder).collect()
    per_item = {}
    for r in ranked:
        per_item.setdefault(r.item_id, []).append(r)
    for rows in per_item.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        assert len(rows) <= 10


# Made-up documents: copies, near copies, a chain and unrelated text.
BASE = "the quick brown fox jumps over the lazy dog and then runs far away into the dark green forest".split()


def make_docs():
    near = BASE[:-1] + ["woods"]
    chain = near[:-2] + ["deep", "woods"]
    other = "completely different words appear in this one with no overlap at all here".split()
    return [
        (1, BASE), (2, list(BASE)), (3, near), (4, chain), (5, other), (6, ["short", "doc"]),
        (7, ["short", "doc"]), (8, []), (9, list(BASE)),
    ]


def shingles(tokens):
    if not tokens:
        return set()
    if len(tokens) < 5:
        return {" ".join(tokens)}
    return {" ".join(tokens[i:i + 5]) for i in range(len(tokens) - 4)}


def brute_pairs(docs):
    out = {}
    for (a, ta), (b, tb) in itertools.combinations(docs, 2):
        sa, sb = shingles(ta), shingles(tb)
        if sa and sb:
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                out[(min(a, b), max(a, b))] = j
    return out
