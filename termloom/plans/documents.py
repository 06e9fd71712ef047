"""Index-building jobs over the ``documents`` table.

Every job is a function of ``(spark, data_dir)`` that reads
``data_dir/documents.parquet`` and returns a DataFrame.  Rows with null text
take no part unless a job says otherwise.  The ``*_SQL`` constants state the
same results in DuckDB SQL over a view named ``documents``; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.functions.encoding import posting_list_line, vbyte_length
from termloom.functions.text import raw_length, strip_trailing_cr, token_count, tokens
from termloom.operators import lists as L
from termloom.operators import postings as P
from termloom.operators.ordered import previous_value
from termloom.operators.stats import collection_stats, length_stats_by
from termloom.sources import tables
from termloom.sources.staging import stage

# Block of doc_ids for lists and ordered scans.
BLOCK_SIZE = L.DEFAULT_BLOCK_SIZE
# Doc ids per bounded list in blocked_posting_lists.
LIST_BLOCK_SIZE = 1024
# Shards of the document-partitioned index.
N_SHARDS = 16
# Length of the top-terms report.
TOP_TERMS = 100


def document_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(term, doc_id, tf, doc_len)``: one row per document and distinct term."""
    return P.term_frequencies(tables.documents(spark, data_dir))


# ---------------------------------------------------------------- tokens

def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's normalized token list; null text gives null tokens."""
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", tokens("text").alias("tokens"))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count; null text gives null."""
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", token_count("text").alias("doc_len"))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings ``(term, doc_id, tf, doc_len)``, counted inside each document row."""
    return document_postings(spark, data_dir)


def posting_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One posting tuple per token occurrence, the indexer's original output form."""
    return P.posting_occurrences(document_postings(spark, data_dir))


# ---------------------------------------------------------------- lists

def gap_encoded_posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term, its documents ascending by doc_id as ``(gap, tf, doc_len)``."""
    return L.gap_encoded_lists(document_postings(spark, data_dir), block_size=BLOCK_SIZE)


def posting_list_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gap-encoded list as its text line ``(term,[[gap, tf, doc_len], ...])``."""
    lists = gap_encoded_posting_lists(spark, data_dir)
    return lists.select("term", posting_list_line("term", "postings").alias("line"))


def flat_gap_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-encoded postings as flat rows, for terms too large for one list.

    The blocked scan reads the postings twice (rows and block summary), so
    they are staged once instead of tokenizing the corpus twice.
    """
    postings = stage(document_postings(spark, data_dir), "flat_gap_postings/postings")
    return L.flat_gap_postings(postings, block_size=BLOCK_SIZE)


def string_order_posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists ordered by doc_id as text, as a windowed builder that sorts strings emits them."""
    return L.string_order_lists(document_postings(spark, data_dir))


def index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term dictionary: document frequency and the full list with real doc_ids."""
    return L.index_entries(document_postings(spark, data_dir), block_size=BLOCK_SIZE)


def blocked_posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists cut into doc_id blocks of 1024, so hot terms become many bounded rows."""
    return L.blocked_lists(document_postings(spark, data_dir), block_size=LIST_BLOCK_SIZE)


def document_partitioned_posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """A document-partitioned index: per shard (doc_id mod 16) and term, its own list."""
    postings = document_postings(spark, data_dir).withColumn(
        "shard", F.pmod(F.col("doc_id"), F.lit(N_SHARDS)).cast("int")
    )
    lists = L.gap_encoded_lists(postings, keys=("shard", "term"), block_size=BLOCK_SIZE)
    return lists.select("shard", "term", F.size("postings").cast("bigint").alias("doc_freq"), "postings")


def term_partitioned_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings routed by term and sorted by (term, doc_id) within each partition."""
    # Hash routing on term over spark.sql.shuffle.partitions; AQE may merge
    # small partitions but never splits a term across two.
    return document_postings(spark, data_dir).repartition("term").sortWithinPartitions("term", "doc_id")


def vbyte_index_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes each term's gap-encoded list takes in variable-byte encoding."""
    postings = stage(document_postings(spark, data_dir), "vbyte_index_size/postings")
    flat = L.flat_gap_postings(postings, block_size=BLOCK_SIZE)
    sized = flat.select(
        "term",
        vbyte_length("gap").alias("id_b"),
        vbyte_length("tf").alias("tf_b"),
        vbyte_length("doc_len").alias("len_b"),
    )
    return sized.groupBy("term").agg(
        F.count(F.lit(1)).cast("bigint").alias("doc_freq"),
        F.sum("id_b").cast("bigint").alias("id_bytes"),
        F.sum("tf_b").cast("bigint").alias("tf_bytes"),
        F.sum("len_b").cast("bigint").alias("len_bytes"),
    ).withColumn("total_bytes", F.col("id_bytes") + F.col("tf_bytes") + F.col("len_bytes"))


# ---------------------------------------------------------------- statistics

def length_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token length minus the previous document's (doc_id order)."""
    # Staged: the blocked scan reads the (small) lengths twice.
    docs = stage(
        tables.documents(spark, data_dir).select("doc_id", token_count("text").alias("doc_len")),
        "length_deltas/lengths",
    )
    with_prev = previous_value(docs, [], "doc_id", "doc_len", "_prev_len", BLOCK_SIZE)
    return with_prev.select(
        "doc_id", "doc_len",
        (F.col("doc_len") - F.coalesce(F.col("_prev_len"), F.lit(0))).cast("bigint").alias("len_delta"),
    )


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: documents containing it and its total occurrences."""
    return P.document_frequencies(document_postings(spark, data_dir))


def _term_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per term plus one null-term row counting documents and tokens.

    A single scan feeds every vocabulary figure: each document contributes a
    marker row (term null) carrying its length, and its postings.
    """
    docs = P.with_term_counts(P.with_tokens(tables.documents(spark, data_dir)))
    marker = F.struct(F.lit(None).cast("string").alias("term"), F.col("doc_len").alias("tf"), F.lit(1).alias("is_doc"))
    terms = F.transform("counts", lambda c: F.struct(c["term"].alias("term"), c["tf"].alias("tf"), F.lit(0).alias("is_doc")))
    rows = docs.select(F.inline(F.concat(F.array(marker), terms)))
    return rows.groupBy("term").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("tf").cast("bigint").alias("tf"),
    )


def vocabulary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, distinct terms, postings and tokens of the corpus, in one scan."""
    summary = _term_summary(spark, data_dir)
    is_term = F.col("term").isNotNull()
    return summary.agg(
        F.sum(F.when(~is_term, F.col("rows")).otherwise(0)).cast("bigint").alias("n_docs"),
        F.count(F.when(is_term, 1)).cast("bigint").alias("n_terms"),
        F.sum(F.when(is_term, F.col("rows")).otherwise(0)).cast("bigint").alias("n_postings"),
        F.sum(F.when(is_term, F.col("tf")).otherwise(0)).cast("bigint").alias("n_tokens"),
    )


def token_stats_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language as stored: document count, total and mean token length."""
    docs = tables.documents(spark, data_dir, extra=("lang",)).select("lang", token_count("text").alias("doc_len"))
    return length_stats_by(docs, "lang")


def top_terms_by_doc_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred terms in the most documents, with their share of documents."""
    summary = _term_summary(spark, data_dir)
    n_docs = summary.where(F.col("term").isNull()).select(F.sum("rows")).scalar()
    top = (
        summary.where(F.col("term").isNotNull())
        .select("term", F.col("rows").alias("doc_freq"), F.col("tf").alias("coll_freq"))
        .orderBy(F.col("doc_freq").desc(), F.col("term").asc())
        .limit(TOP_TERMS)
    )
    rank = F.row_number().over(Window.orderBy(F.col("doc_freq").desc(), F.col("term").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "term", "doc_freq", "coll_freq",
        (F.col("doc_freq") / n_docs).cast("double").alias("doc_share"),
    )


def posting_list_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms bucketed by list length in powers of two, for sizing shards and spotting hot lists.

    Bucket b holds the terms whose document frequency lies in [2**b, 2**(b+1)),
    found by integer comparisons (no floating logarithm): terms, their postings
    and the longest list in the bucket.
    """
    df = P.document_frequencies(document_postings(spark, data_dir))
    bucket = F.expr("size(filter(sequence(1, 62), k -> doc_freq >= shiftleft(1L, k)))")
    return df.groupBy(bucket.cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_terms"),
        F.sum("doc_freq").cast("bigint").alias("n_postings"),
        F.max("doc_freq").cast("bigint").alias("max_doc_freq"),
    ).withColumn("min_doc_freq", F.expr("shiftleft(1L, bucket)"))


# ---------------------------------------------------------------- raw lines

def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, line_no, text)``: each document's LF-separated lines, one CR removed."""
    docs = tables.documents(spark, data_dir)
    return docs.select(
        "doc_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "line")
    ).select("doc_id", (F.col("pos") + 1).cast("bigint").alias("line_no"), strip_trailing_cr("line").alias("text"))


def raw_line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw field count of every document line, by the statistics job's rules."""
    return document_lines(spark, data_dir).select("doc_id", "line_no", raw_length("text").alias("raw_len"))


def document_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(DocInfo, lines, total fields, truncated average)`` over all document lines."""
    return collection_stats(raw_line_lengths(spark, data_dir))


# ---------------------------------------------------------------- oracles

DOC_TOKENS_CTE = r"""
docs AS (
  SELECT doc_id, lang,
         regexp_extract_all(regexp_replace(lower(text), '[^a-z0-9_ \t\n\r\f]', '', 'g'), '[a-z0-9_]+') AS tokens
  FROM documents WHERE text IS NOT NULL),
occ AS (SELECT doc_id, len(tokens)::BIGINT AS doc_len, unnest(tokens) AS term FROM docs),
tf AS (SELECT term, doc_id, count(*)::BIGINT AS tf, any_value(doc_len)::BIGINT AS doc_len
       FROM occ GROUP BY term, doc_id)"""

TOKENIZE_DOCUMENTS_SQL = r"""
SELECT doc_id,
       regexp_extract_all(regexp_replace(lower(text), '[^a-z0-9_ \t\n\r\f]', '', 'g'), '[a-z0-9_]+') AS tokens
FROM documents"""

DOCUMENT_LENGTHS_SQL = r"""
SELECT doc_id,
       len(regexp_extract_all(regexp_replace(lower(text), '[^a-z0-9_ \t\n\r\f]', '', 'g'), '[a-z0-9_]+'))::BIGINT AS doc_len
FROM documents"""

TERM_FREQUENCIES_SQL = f"WITH {DOC_TOKENS_CTE}\nSELECT term, doc_id, tf, doc_len FROM tf"

POSTING_OCCURRENCES_SQL = f"WITH {DOC_TOKENS_CTE}\nSELECT o.term, o.doc_id, tf.tf, tf.doc_len FROM occ o JOIN tf USING (term, doc_id)"

GAP_ENCODED_POSTING_LISTS_SQL = f"""WITH {DOC_TOKENS_CTE},
g AS (SELECT term, doc_id, tf, doc_len,
             doc_id - lag(doc_id, 1, 0) OVER (PARTITION BY term ORDER BY doc_id) AS gap FROM tf)
SELECT term, list({{'gap': gap, 'tf': tf, 'doc_len': doc_len}} ORDER BY doc_id) AS postings
FROM g GROUP BY term"""

POSTING_LIST_LINES_SQL = f"""WITH {DOC_TOKENS_CTE},
g AS (SELECT term, doc_id, tf, doc_len,
             doc_id - lag(doc_id, 1, 0) OVER (PARTITION BY term ORDER BY doc_id) AS gap FROM tf)
SELECT term, '(' || term || ',[' || string_agg('[' || gap || ', ' || tf || ', ' || doc_len || ']', ', ' ORDER BY doc_id) || '])' AS line
FROM g GROUP BY term"""

FLAT_GAP_POSTINGS_SQL = f"""WITH {DOC_TOKENS_CTE}
SELECT term, doc_id, doc_id - lag(doc_id, 1, 0) OVER (PARTITION BY term ORDER BY doc_id) AS gap, tf, doc_len FROM tf"""

STRING_ORDER_POSTING_LISTS_SQL = f"""WITH {DOC_TOKENS_CTE},
g AS (SELECT term, doc_id, tf, doc_len,
             doc_id - lag(doc_id, 1, 0) OVER (PARTITION BY term ORDER BY doc_id::VARCHAR) AS gap FROM tf)
SELECT term, list({{'gap': gap, 'tf': tf, 'doc_len': doc_len}} ORDER BY doc_id::VARCHAR) AS postings
FROM g GROUP BY term"""

INDEX_ENTRIES_SQL = f"""WITH {DOC_TOKENS_CTE}
SELECT term, count(*)::BIGINT AS doc_freq,
       list({{'doc_id': doc_id, 'tf': tf, 'doc_len': doc_len}} ORDER BY doc_id) AS postings
FROM tf GROUP BY term"""

BLOCKED_POSTING_LISTS_SQL = f"""WITH {DOC_TOKENS_CTE},
b AS (SELECT *, floor(doc_id / {LIST_BLOCK_SIZE})::BIGINT AS block FROM tf),
g AS (SELECT term, block, doc_id, tf, doc_len,
             doc_id - lag(doc_id, 1, block * {LIST_BLOCK_SIZE}) OVER (PARTITION BY term, block ORDER BY doc_id) AS gap FROM b)
SELECT term, block, list({{'gap': gap, 'tf': tf, 'doc_len': doc_len}} ORDER BY doc_id) AS postings
FROM g GROUP BY term, block"""

DOCUMENT_PARTITIONED_POSTING_LISTS_SQL = f"""WITH {DOC_TOKENS_CTE},
s AS (SELECT *, (((doc_id % {N_SHARDS}) + {N_SHARDS}) % {N_SHARDS})::INTEGER AS shard FROM tf),
g AS (SELECT shard, term, doc_id, tf, doc_len,
             doc_id - lag(doc_id, 1, 0) OVER (PARTITION BY shard, term ORDER BY doc_id) AS gap FROM s)
SELECT shard, term, count(*)::BIGINT AS doc_freq,
       list({{'gap': gap, 'tf': tf, 'doc_len': doc_len}} ORDER BY doc_id) AS postings
FROM g GROUP BY shard, term"""

TERM_PARTITIONED_POSTINGS_SQL = TERM_FREQUENCIES_SQL

_VB = "(CASE WHEN {v} < 0 THEN 10 WHEN {v} = 0 THEN 1 ELSE ceil((floor(log2({v}::DOUBLE)) + 1) / 7) END)"

VBYTE_INDEX_SIZE_SQL = f"""WITH {DOC_TOKENS_CTE},
g AS (SELECT term, doc_id - lag(doc_id, 1, 0) OVER (PARTITION BY term ORDER BY doc_id) AS gap, tf, doc_len FROM tf),
v AS (SELECT term,
        CASE WHEN gap < 0 THEN 10 ELSE 1 + (gap >= 128)::INT + (gap >= 16384)::INT + (gap >= 2097152)::INT
             + (gap >= 268435456)::INT + (gap >= 34359738368)::INT + (gap >= 4398046511104)::INT
             + (gap >= 562949953421312)::INT + (gap >= 72057594037927936)::INT END AS ib,
        1 + (tf >= 128)::INT + (tf >= 16384)::INT + (tf >= 2097152)::INT + (tf >= 268435456)::INT AS tb,
        1 + (doc_len >= 128)::INT + (doc_len >= 16384)::INT + (doc_len >= 2097152)::INT + (doc_len >= 268435456)::INT AS lb
      FROM g)
SELECT term, count(*)::BIGINT AS doc_freq, sum(ib)::BIGINT AS id_bytes, sum(tb)::BIGINT AS tf_bytes,
       sum(lb)::BIGINT AS len_bytes, (sum(ib) + sum(tb) + sum(lb))::BIGINT AS total_bytes
FROM v GROUP BY term"""

LENGTH_DELTAS_SQL = r"""
WITH d AS (
  SELECT doc_id, len(regexp_extract_all(regexp_replace(lower(text), '[^a-z0-9_ \t\n\r\f]', '', 'g'), '[a-z0-9_]+'))::BIGINT AS doc_len
  FROM documents WHERE text IS NOT NULL)
SELECT doc_id, doc_len, doc_len - lag(doc_len, 1, 0) OVER (ORDER BY doc_id) AS len_delta FROM d"""

DOCUMENT_FREQUENCIES_SQL = f"""WITH {DOC_TOKENS_CTE}
SELECT term, count(*)::BIGINT AS doc_freq, sum(tf)::BIGINT AS coll_freq FROM tf GROUP BY term"""

VOCABULARY_SUMMARY_SQL = f"""WITH {DOC_TOKENS_CTE}
SELECT (SELECT count(*) FROM docs)::BIGINT AS n_docs,
       (SELECT count(DISTINCT term) FROM tf)::BIGINT AS n_terms,
       (SELECT count(*) FROM tf)::BIGINT AS n_postings,
       (SELECT coalesce(sum(len(tokens)), 0) FROM docs)::BIGINT AS n_tokens"""

TOKEN_STATS_BY_LANG_SQL = f"""WITH {DOC_TOKENS_CTE}
SELECT lang, count(*)::BIGINT AS total_docs, sum(len(tokens))::BIGINT AS total_len,
       (sum(len(tokens)) / count(*))::DOUBLE AS avgdl
FROM docs GROUP BY lang"""

TOP_TERMS_BY_DOC_FREQ_SQL = f"""WITH {DOC_TOKENS_CTE},
f AS (SELECT term, count(*)::BIGINT AS doc_freq, sum(tf)::BIGINT AS coll_freq FROM tf GROUP BY term)
SELECT (row_number() OVER (ORDER BY doc_freq DESC, term))::INTEGER AS rank, term, doc_freq, coll_freq,
       (doc_freq / (SELECT count(*) FROM docs))::DOUBLE AS doc_share
FROM f ORDER BY doc_freq DESC, term LIMIT {TOP_TERMS}"""

DOC_LINES_CTE = r"""
lines AS (
  SELECT doc_id, (generate_subscripts(string_split(text, chr(10)), 1))::BIGINT AS line_no,
         unnest(string_split(text, chr(10))) AS raw
  FROM documents WHERE text IS NOT NULL),
clean AS (SELECT doc_id, line_no, CASE WHEN suffix(raw, chr(13)) THEN raw[1:-2] ELSE raw END AS t FROM lines)"""

RAW_LEN_EXPR = r"""CASE WHEN t = '' THEN 1 ELSE len(regexp_extract_all(t, '[^ \t\n\x0B\f\r]+'))
     + regexp_matches(t, '^[ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]')::INT END"""

RAW_LINE_LENGTHS_SQL = f"""WITH {DOC_LINES_CTE}
SELECT doc_id, line_no, ({RAW_LEN_EXPR})::BIGINT AS raw_len FROM clean"""

DOCUMENT_LINE_STATS_SQL = f"""WITH {DOC_LINES_CTE},
r AS (SELECT ({RAW_LEN_EXPR})::BIGINT AS raw_len FROM clean)
SELECT 'DocInfo' AS name, count(*)::BIGINT AS total_docs, sum(raw_len)::BIGINT AS total_len,
       (sum(raw_len) // count(*))::BIGINT AS avgdl
FROM r HAVING count(*) > 0"""

POSTING_LIST_SIZE_HISTOGRAM_SQL = f"""WITH {DOC_TOKENS_CTE},
f AS (SELECT term, count(*)::BIGINT AS doc_freq FROM tf GROUP BY term),
b AS (SELECT *, len(list_filter(range(1, 63), lambda k: doc_freq >= (1::BIGINT << k)))::INTEGER AS bucket FROM f)
SELECT bucket, count(*)::BIGINT AS n_terms, sum(doc_freq)::BIGINT AS n_postings, max(doc_freq)::BIGINT AS max_doc_freq,
       (1::BIGINT << bucket) AS min_doc_freq
FROM b GROUP BY bucket"""
