"""Query evaluation over the index: BM25 top-k, Boolean AND, exact phrase.

Candidates come from the inverted index: each query is matched through its
rarest term (smallest document frequency), which bounds the candidate set by
that term's list instead of the list of the query's most common term.  Each
candidate is then verified against the document's own token array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.sources.staging import stage

TOP_K = 10
# Pairs of a document and a query that one task may have to score.
PAIRS_PER_TASK = 1 << 19
# Documents whose postings one task deals out to the tasks that score them.
DOCS_PER_TASK = 4096
# A shuffle to more partitions than this holds and sorts a task's rows in memory first.
UNSORTED_PARTITIONS = 200


def query_terms(queries: DataFrame) -> DataFrame:
    """``(item_id, term)``: the distinct tokens of each ``(item_id, tokens)`` query."""
    return queries.select("item_id", F.explode(F.array_distinct("tokens")).alias("term"))


# Scores are summed as integers in units of 1e-12: integer addition does not
# depend on order, so equal weight sets give equal scores on any partitioning.
SCORE_UNITS = 1e12


def spread_postings(postings: DataFrame, n_docs: int) -> DataFrame:
    """Postings in parts of bounded size, so that a later shuffle to any number of tasks holds few of them in memory."""
    return postings.repartition(min(n_docs // DOCS_PER_TASK + 1, UNSORTED_PARTITIONS), "doc_id")


def bm25_top_k(weights: DataFrame, queries: DataFrame, k: int = TOP_K, n_docs: int | None = None) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the k best documents per query by summed weight.

    Ties fall to the smaller doc_id.  Postings are dealt out by document, and
    the staged query terms are small enough to meet them there, so scores are
    summed in place and only the k best of each query leave a task.  A common
    word makes every document a match of every query; given the number of
    documents, ``n_docs``, there are so many tasks that none scores more pairs
    than fit its memory, however large the collection.
    """
    terms = stage(query_terms(queries), "query_terms")
    tasks = [] if n_docs is None else [n_docs * terms.select("item_id").distinct().count() // PAIRS_PER_TASK + 1]
    hits = weights.select("term", "doc_id", "weight").repartition(*tasks, "doc_id").join(terms, on="term")
    scored = hits.groupBy("item_id", "doc_id").agg(
        F.sum(F.floor(F.col("weight") * SCORE_UNITS)).alias("units")
    )
    order = Window.partitionBy("item_id").orderBy(F.col("units").desc(), F.col("doc_id").asc())
    return (
        scored.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("item_id", "rank", "doc_id", (F.col("units") / SCORE_UNITS).cast("double").alias("score"))
    )


def _rarest_term(terms: DataFrame, doc_freq: DataFrame) -> DataFrame:
    with_df = terms.join(doc_freq, on="term", how="left").fillna(0, subset=["df"])
    return with_df.groupBy("item_id").agg(
        F.min_by("term", F.struct("df", "term")).alias("term"),
        F.min("df").alias("_min_df"),
    )


def conjunctive_matches(docs: DataFrame, postings: DataFrame, doc_freq: DataFrame, queries: DataFrame) -> DataFrame:
    """``(item_id, doc_id, match_len)``: documents containing every distinct query term."""
    terms = query_terms(queries)
    wanted = terms.groupBy("item_id").agg(F.collect_set("term").alias("q"))
    seed = _rarest_term(terms, doc_freq).where(F.col("_min_df") > 0).select("item_id", "term")
    candidates = seed.join(postings.select("term", "doc_id"), on="term").select("item_id", "doc_id")
    with_docs = candidates.join(wanted, on="item_id").join(
        docs.select("doc_id", F.array_distinct("tokens").alias("d"), "doc_len"), on="doc_id"
    )
    return with_docs.where(F.size(F.array_except("q", "d")) == 0).select(
        "item_id", "doc_id", F.col("doc_len").cast("bigint").alias("match_len")
    )


def phrase_matches(docs: DataFrame, postings: DataFrame, doc_freq: DataFrame, queries: DataFrame) -> DataFrame:
    """``(item_id, doc_id, occurrences)``: documents holding the query's token list as a contiguous run."""
    terms = query_terms(queries)
    seed = _rarest_term(terms, doc_freq).where(F.col("_min_df") > 0).select("item_id", "term")
    candidates = seed.join(postings.select("term", "doc_id"), on="term").select("item_id", "doc_id")
    phrases = queries.select("item_id", F.col("tokens").alias("phrase"))
    with_docs = candidates.join(phrases, on="item_id").join(docs.select("doc_id", "tokens"), on="doc_id")
    n = F.size("tokens")
    m = F.size("phrase")
    starts = F.sequence(F.lit(1), F.greatest(n - m + 1, F.lit(1)))
    hits = F.filter(
        starts,
        lambda i: (i <= n - m + 1)
        & (F.element_at("tokens", i) == F.element_at("phrase", 1))
        & (F.slice("tokens", i, m) == F.col("phrase")),
    )
    counted = with_docs.select("item_id", "doc_id", F.size(hits).cast("bigint").alias("occurrences"))
    return counted.where(F.col("occurrences") > 0)
