"""Plan shape: no row-at-a-time Python, one tokenizer pass, filters reach the scan."""

import inspect

import pytest

from compare import data_dir
from termloom.plans import documents


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["term_frequencies", "gap_encoded_posting_lists", "document_frequencies",
                                  "vocabulary_summary", "posting_occurrences", "index_entries"])
def test_tokenizer_runs_once(spark, name):
    plan = executed_plan(getattr(documents, name)(spark, data_dir("sf0.001")))
    assert plan.count("regexp_extract_all") == 1


def test_null_text_filter_and_columns_reach_the_scan(spark):
    plan = executed_plan(documents.term_frequencies(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(text)]" in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
