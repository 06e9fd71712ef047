"""Tokenizer and raw field counter on edge-case strings."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termloom.functions.text import clean_line, raw_length, split_tokens, token_count, tokens

CASES = [
    ("half-past(9),then;home", ["halfpast9thenhome"], 1),
    ("Don't stop-me NOW!", ["dont", "stopme", "now"], 3),
    ("snake_case 3.14", ["snake_case", "314"], 2),
    ("a\tb\nc\rd\fe", ["a", "b", "c", "d", "e"], 5),
    ("a\x0bb", ["ab"], 2),
    ("a\xa0b", ["ab"], 1),
    ("Größe ñ été", ["gre", "t"], 3),
    ("İK", ["ik"], 1),
    ("--- !!!", [], 2),
    ("", [], 1),
    (" ", [], 0),
    ("  a b", ["a", "b"], 3),
    ("a b  ", ["a", "b"], 2),
    (None, None, None),
]


@pytest.fixture(scope="module")
def results(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, text string")
    rows = df.select("i", tokens("text").alias("t"), raw_length("text").alias("r"), token_count("text").alias("n")).collect()
    return {r.i: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_tokens_and_raw_length(results, i):
    text, want_tokens, want_raw = CASES[i]
    row = results[i]
    assert row.t == want_tokens
    assert row.r == want_raw
    assert row.n == (None if want_tokens is None else len(want_tokens))


def test_clean_line_strips_one_bom_and_one_cr(spark):
    rows = spark.createDataFrame(
        [("﻿abc\r",), ("abc\r\r",), ("﻿﻿x",), ("plain",)], "text string"
    ).select(clean_line("text").alias("c")).collect()
    assert [r.c for r in rows] == ["abc", "abc\r", "﻿x", "plain"]


def test_tokenizer_runs_once_in_the_plan(spark):
    from termloom.operators.postings import term_frequencies

    df = spark.createDataFrame([(1, "a b a")], "doc_id bigint, text string")
    plan = term_frequencies(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_tokens_of_arrow_batches_equal_the_expression(spark):
    # Made-up texts.
    texts = ["Stop-me 3.14 x", "", "Kİ Größe\x0bq", "-- !", "a", "b\tc\r\nd_e\x0cf", "中 a b", " end "]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string").select(F.lower("t").alias("low"), tokens("t").alias("w")).collect()
    lowered = pa.array(["skipped"] + [r.low for r in rows]).slice(1)
    found, count = split_tokens(lowered)
    assert found.to_pylist() == [w for r in rows for w in r.w]
    assert count.tolist() == [len(r.w) for r in rows]
