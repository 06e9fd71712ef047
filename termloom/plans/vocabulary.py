"""Jobs on terms: where they stand, how they are spelled, what they say about a collection, and lookups in a stored index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.functions.text import clean_line
from termloom.functions.text import tokens as tokens_of
from termloom.operators import lists as L
from termloom.operators import postings as P
from termloom.operators.edits import suggestions
from termloom.operators.positions import word_positions
from termloom.plans.corpus import CLEAN_CTE, TOKENS_EXPR, _normalized_collection, corpus_lines
from termloom.plans.documents import DOC_TOKENS_CTE
from termloom.plans.tuples import PARSED_TUPLES_CTE
from termloom.sources import tables
from termloom.sources.staging import stage
from termloom.sources.tuples import accepted_tuples

DISTINCTIVE_TERMS = 20
LARGEST_INT = 2**31 - 1


def positional_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term of each document with its places in the token list, counted from 0; written as a table."""
    return stage(word_positions(tables.documents(spark, data_dir)), "positions")


def incomplete_indexed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose posting tuples were lost or doubled: a term of frequency tf needs tf equal lines."""
    tuples = accepted_tuples(tables.read_table(spark, data_dir, "posting_tuple_lines")).where(
        F.col("tf").between(1, LARGEST_INT) & F.col("doc_len").between(1, LARGEST_INT))
    written = tuples.groupBy("doc_id", "doc_len", "term", "tf").agg(F.count("*").alias("n"))
    zero = F.lit(0)
    checked = written.groupBy("doc_id", "doc_len").agg(
        F.sum("n").alias("token_lines"), F.sum(F.greatest(F.col("tf") - F.col("n"), zero)).alias("missing_lines"),
        F.sum(F.greatest(F.col("n") - F.col("tf"), zero)).alias("surplus_lines"), F.sum("tf").alias("_tf"))
    return checked.withColumn("lost_tokens", F.col("doc_len") - F.col("_tf")).drop("_tf").where(
        "missing_lines != 0 or surplus_lines != 0 or lost_tokens != 0")


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each term the most common term one edit away, when that is more common."""
    frequencies = P.document_frequencies(P.term_frequencies(tables.documents(spark, data_dir)))
    return suggestions(stage(frequencies.select("term", "doc_freq"), "frequencies"))


def distinctive_terms_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty terms most overused in each collection against the rest of the corpus, by log-likelihood.

    Tokens are counted per file first, so the largest file and the most common
    words are reduced before anything is joined.
    """
    lines = corpus_lines(spark, data_dir).select("path", F.explode(tokens_of(clean_line("text"))).alias("term"))
    files = tables.read_table(spark, data_dir, "corpus_files", spread_input=False).select("path", _normalized_collection().alias("collection"))
    per_file = lines.groupBy("path", "term").agg(F.count("*").alias("n"))
    counts = stage(per_file.join(files, on="path", how="left").groupBy("collection", "term").agg(F.sum("n").alias("a")), "collection_terms")
    totals = counts.groupBy("collection").agg(F.sum("a").alias("c"))
    whole = counts.agg(F.coalesce(F.sum("a"), F.lit(0))).first()[0]
    everywhere = counts.groupBy("term").agg(F.sum("a").alias("ab"))
    joined = counts.where("collection is not null").join(totals, on="collection").join(everywhere, on="term")
    # Products of counts exceed 64 bits on a large corpus.
    a, ab, c, total = *(F.col(name).cast("double") for name in ("a", "ab", "c")), F.lit(float(whole))
    b, d = ab - a, total - c
    inside = a * F.log(a * total / (c * ab))
    outside = F.when(b == 0, 0.0).otherwise(b * F.log(b * total / (d * ab)))
    over = joined.where(a * d > b * c).withColumn("score", 2 * (inside + outside))
    order = Window.partitionBy("collection").orderBy(F.round("score", 6).desc(), "term")
    return over.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= DISTINCTIVE_TERMS).select(
        "collection", "rank", "term", F.col("a").alias("occurrences"), "score")


def write_index(lists: DataFrame, path: str) -> None:
    """Store ``(term, postings)`` lists in term order, so a lookup skips the row groups that cannot hold its terms."""
    lists.repartitionByRange("term").sortWithinPartitions("term").write.parquet(path)


def lookup(index: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, doc_freq, postings)`` for each distinct term asked for; an unknown term has an empty list.

    The staged terms go to where the index is read, so only lists asked for leave it.
    """
    nothing = F.array().cast(index.schema["postings"].dataType)
    asked = stage(terms.select("term").distinct(), "asked_terms")
    hits = index.select("term", "postings").join(asked, on="term")
    found = asked.join(hits, on="term", how="left")
    postings = F.coalesce("postings", nothing)
    return found.select("term", F.size(postings).cast("bigint").alias("doc_freq"), postings.alias("postings"))


def term_postings_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting lists of all words of the benchmark texts, answered from a stored index of the documents."""
    from termloom.session import new_work_dir

    path = f"{new_work_dir(spark, 'term_postings_lookup')}/index"
    write_index(L.gap_encoded_lists(P.term_frequencies(tables.documents(spark, data_dir))), path)
    asked = P.with_tokens(tables.benchmark(spark, data_dir)).select(F.explode("tokens").alias("term"))
    return lookup(spark.read.parquet(path), asked)


POSITIONAL_POSTINGS_SQL = f"""WITH {DOC_TOKENS_CTE},
p AS (SELECT doc_id, len(tokens)::BIGINT AS doc_len, unnest(tokens) AS term, unnest(range(len(tokens))) AS i FROM docs)
SELECT term, doc_id, doc_len, list(i ORDER BY i) AS positions FROM p GROUP BY term, doc_id, doc_len"""

INCOMPLETE_INDEXED_DOCUMENTS_SQL = f"""WITH {PARSED_TUPLES_CTE},
w AS (SELECT doc_id, doc_len, term, tf, count(*) AS n FROM acc
      WHERE tf BETWEEN 1 AND 2147483647 AND doc_len BETWEEN 1 AND 2147483647 GROUP BY ALL),
s AS (SELECT doc_id, doc_len, sum(n)::BIGINT AS token_lines, sum(greatest(tf - n, 0))::BIGINT AS missing_lines,
             sum(greatest(n - tf, 0))::BIGINT AS surplus_lines, (doc_len - sum(tf))::BIGINT AS lost_tokens FROM w GROUP BY doc_id, doc_len)
SELECT doc_id, doc_len, token_lines, missing_lines, surplus_lines, lost_tokens FROM s
WHERE missing_lines <> 0 OR surplus_lines <> 0 OR lost_tokens <> 0"""

DISTINCTIVE_TERMS_BY_COLLECTION_SQL = f"""WITH {CLEAN_CTE},
f AS (SELECT path, lower(trim(collection, ' ' || chr(9))) AS collection FROM corpus_files),
t AS (SELECT collection, unnest({TOKENS_EXPR}) AS term FROM c LEFT JOIN f USING (path)),
n AS (SELECT collection, term, count(*)::DOUBLE AS a FROM t GROUP BY ALL),
m AS (SELECT *, sum(a) OVER (PARTITION BY term) - a AS b, sum(a) OVER (PARTITION BY collection) AS c, sum(a) OVER () AS total FROM n),
s AS (SELECT collection, term, a::BIGINT AS occurrences,
             2 * (a * ln(a * total / (c * (a + b))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b * total / ((total - c) * (a + b))) END) AS score
      FROM m WHERE collection IS NOT NULL AND a * (total - c) > b * c)
SELECT collection, (row_number() OVER (PARTITION BY collection ORDER BY round(score, 6) DESC, term))::INT AS rank, term, occurrences, score
FROM s QUALIFY rank <= 20"""

TERM_POSTINGS_LOOKUP_SQL = f"""WITH {DOC_TOKENS_CTE},
g AS (SELECT term, doc_id, tf, doc_len, doc_id - lag(doc_id, 1, 0) OVER (PARTITION BY term ORDER BY doc_id) AS gap FROM tf),
l AS (SELECT term, list({{'gap': gap, 'tf': tf, 'doc_len': doc_len}} ORDER BY doc_id) AS postings FROM g GROUP BY term),
q AS (SELECT DISTINCT unnest(regexp_extract_all(regexp_replace(lower(text), '[^a-z0-9_ \\t\\n\\r\\f]', '', 'g'), '[a-z0-9_]+')) AS term FROM benchmark)
SELECT term, coalesce(len(postings), 0)::BIGINT AS doc_freq, coalesce(postings, []) AS postings FROM q LEFT JOIN l USING (term)"""
