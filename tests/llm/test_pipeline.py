"""Each stage of the corpus pipeline on a small table made up here, with nulls, repeated rows and ids, and clashing columns."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, row string, key long, shard int, quality_score double"
ITEM = "How many days does the made up week of this test have. It has eleven days."


def sentence(rng, n):
    return " ".join("".join(rng.choice(["ba", "do", "ki", "lu", "me", "ra", "so"]) for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def made(spark):
    rng = random.Random(1)
    rows = [[i, sentence(rng, 80), "en", "ab"[i % 2]] for i in range(120)]
    for r in rows[::4]:  # shouting texts are labelled bad
        r[1] = r[1][:100] + r[1][100:].upper().replace(" ", "!! ")
    near = lambda text, word: text + " " + word
    rows += [[200 + i, near(rows[1][1], f"end{i}"), "en", "b"] for i in range(5)]
    rows += [[300, sentence(rng, 70), "de", None]]
    rows += [[300, near(rows[-1][1], "other"), "de", None], rows[-1]]  # one id for two near copies, and a repeated row
    rows += [[None, sentence(rng, 70), "en", "a"]]
    rows += [[None, near(rows[-1][1], "other"), "en", "a"], [400, sentence(rng, 40) + " " + ITEM, "en", "a"], [401, None, None, None], [402, "", "en", "a"]]
    docs = spark.createDataFrame([(*r, "clash", 1, 2, 0.5) for r in rows], SCHEMA).repartition(3)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, folder


def values(df):
    return Counter(map(tuple, df.collect()))


def test_quality_stage_drops_bad_texts_only(spark, made):
    docs, folder = made
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns and not values(kept) - values(docs)
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(range(0, 120, 4))) <= 1 and len(ids & {i for i in range(120) if i % 4}) >= 89


def test_one_row_of_each_group_of_near_copies_stays(spark, made):
    docs, folder = made
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns and not values(kept) - values(docs)
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*range(120), 300, None, 400, 401, 402])


def test_leaks_go_and_other_rows_stay(spark, made):
    docs, folder = made
    assert values(corpus_pipeline.drop_leaks(spark, docs, folder)) == values(docs.where("doc_id is null or doc_id != 400"))


def test_all_stages_together(spark, made):
    docs, folder = made
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    rows = result.collect()
    assert rows and 400 not in {r.doc_id for r in rows} and len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_stages_of_an_empty_table(spark, made):
    docs, folder = made
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, docs.limit(0), folder).count() == 0
