"""Jobs that store the index in a form made for one kind of question, and answer it from there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import tokens
from termloom.operators import postings as P
from termloom.operators.blocks import compressed_blocks, write_blocks
from termloom.operators.periods import daily_summaries, period_statistics, utc_day
from termloom.operators.positions import words_within
from termloom.operators.term_shards import balanced_ranges, write_shards
from termloom.operators.wildcards import expand, write_grams
from termloom.plans.documents import DOC_TOKENS_CTE, N_SHARDS, document_postings
from termloom.plans.vocabulary import positional_postings
from termloom.session import new_work_dir
from termloom.sources import tables
from termloom.sources.staging import stage
from termloom.streaming import indexer as I
from termloom.streaming.segments import add_day, read_segments


def compressed_posting_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index as compressed blocks of 128 postings with a skip table, written in term order."""
    path = f"{new_work_dir(spark, 'compressed_posting_blocks')}/blocks"
    write_blocks(compressed_blocks(stage(document_postings(spark, data_dir), "postings")), path)
    return spark.read.parquet(path)


def near_word_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents where two neighbouring words of a benchmark text stand within five words of each other."""
    positions = positional_postings(spark, data_dir)
    found = tables.benchmark(spark, data_dir).select(tokens("text").alias("t"))
    neighbours = found.select(F.explode(F.zip_with("t", F.slice("t", 2, F.greatest(F.size("t"), F.lit(1))), lambda a, b: F.array_sort(F.array(a, b)))).alias("p"))
    pairs = neighbours.select(F.get("p", 0).alias("word_a"), F.get("p", 1).alias("word_b")).where("word_a != word_b").distinct()
    return words_within(positions, stage(pairs, "word_pairs"))


def wildcard_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index terms behind wildcard patterns made from the benchmark's words: first two letters, an asterisk, last two letters."""
    path = f"{new_work_dir(spark, 'wildcard_term_search')}/grams"
    write_grams(P.document_frequencies(document_postings(spark, data_dir)), path)
    words = tables.benchmark(spark, data_dir).select(F.explode(tokens("text")).alias("word")).where(F.length("word") >= 4)
    return expand(spark.read.parquet(path), words.select(F.concat(F.substring("word", 1, 2), F.lit("*"), F.substring("word", -2, 2)).alias("pattern")))


def balanced_term_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of terms with nearly equal numbers of postings; each range's postings are written to a folder of its own."""
    postings = stage(document_postings(spark, data_dir), "postings")
    ranges = stage(balanced_ranges(P.document_frequencies(postings), N_SHARDS), "ranges")
    write_shards(postings, ranges, f"{new_work_dir(spark, 'balanced_term_shards')}/shards")
    return ranges


def _message_days(spark: SparkSession, data_dir: str, job: str, forms: tuple[str, ...]) -> str:
    work = new_work_dir(spark, job)
    I.stage_messages(tables.read_table_stream(spark, data_dir, "messages"), f"{work}/out", f"{work}/checkpoint", form=forms)
    return work


def segmented_message_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message index after one run for each day: segments of growing size, each a set of posting lists."""
    work = _message_days(spark, data_dir, "segmented_message_index", ("documents", "postings"))
    days = I.staged_documents(spark, f"{work}/out").select(utc_day("ts").alias("day")).distinct().orderBy("day").collect()
    postings = I.staged_postings(spark, f"{work}/out")
    for r in days:
        add_day(postings.where(utc_day("ts") == F.lit(r.day)).select("term", "doc_id", "tf", "doc_len"), f"{work}/segments", r.day)
    return read_segments(spark, f"{work}/segments")


def message_period_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, words and typical lengths of every period between two days, from one stored summary per day."""
    work = _message_days(spark, data_dir, "message_period_statistics", ("documents",))
    summaries = stage(daily_summaries(I.staged_documents(spark, f"{work}/out")), "summaries")
    days = summaries.agg(F.collect_list("day").alias("days"))  # one date per day of messages
    periods = days.select(F.explode("days").alias("first_day"), "days").select("first_day", F.explode("days").alias("last_day"))
    return period_statistics(summaries, periods.where("first_day <= last_day"))


_BENCHMARK_TOKENS = r"regexp_extract_all(regexp_replace(lower(text), '[^a-z0-9_ \t\n\r\f]', '', 'g'), '[a-z0-9_]+')"

NEAR_WORD_SEARCH_SQL = f"""WITH {DOC_TOKENS_CTE},
b AS (SELECT {_BENCHMARK_TOKENS} AS t FROM benchmark),
n AS (SELECT t[i] AS x, t[i + 1] AS y FROM (SELECT t, unnest(range(1, len(t))) AS i FROM b)),
q AS (SELECT DISTINCT least(x, y) AS word_a, greatest(x, y) AS word_b FROM n WHERE x <> y),
p AS (SELECT doc_id, unnest(tokens) AS term, unnest(range(len(tokens))) AS i FROM docs),
near AS (SELECT a.doc_id, a.term AS x, b.term AS y, b.i - a.i AS d FROM p a JOIN p b ON a.doc_id = b.doc_id AND b.i = a.i + 1 WHERE a.term <> b.term
         {"".join(f" UNION ALL SELECT a.doc_id, a.term, b.term, b.i - a.i FROM p a JOIN p b ON a.doc_id = b.doc_id AND b.i = a.i + {k} WHERE a.term <> b.term" for k in range(2, 6))})
SELECT word_a, word_b, doc_id, min(d)::INT AS distance FROM near JOIN q ON word_a = least(x, y) AND word_b = greatest(x, y) GROUP BY ALL"""

WILDCARD_TERM_SEARCH_SQL = f"""WITH {DOC_TOKENS_CTE},
w AS (SELECT DISTINCT unnest({_BENCHMARK_TOKENS}) AS word FROM benchmark),
q AS (SELECT DISTINCT word[:2] AS a, word[-2:] AS b FROM w WHERE len(word) >= 4),
v AS (SELECT term, count(*) AS doc_freq FROM tf GROUP BY term)
SELECT a || '*' || b AS pattern, term, doc_freq FROM q JOIN v ON starts_with(term, a) AND ends_with(term, b) AND len(term) >= 4"""

BALANCED_TERM_SHARDS_SQL = f"""WITH {DOC_TOKENS_CTE},
v AS (SELECT term, count(*) AS doc_freq FROM tf GROUP BY term),
c AS (SELECT *, (sum(doc_freq) OVER (ORDER BY term) - doc_freq) * {N_SHARDS} // sum(doc_freq) OVER () AS cut FROM v)
SELECT (row_number() OVER (ORDER BY cut) - 1)::INT AS shard, min(term) AS first_term, max(term) AS last_term,
       count(*) AS n_terms, sum(doc_freq)::BIGINT AS n_postings FROM c GROUP BY cut"""
