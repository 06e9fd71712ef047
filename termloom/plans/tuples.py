"""Jobs over posting tuple text: ``posting_tuple_lines``.

The list builder reads ``(term,doc_id,tf,doc_len)`` lines, keeps the lines
its parser accepts and builds one gap-encoded list per term sorted by
``(doc_id, tf, doc_len)``; rejected lines are listed apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.encoding import gap_encode
from termloom.operators import lists as L
from termloom.sources import tables
from termloom.sources.tuples import accepted_tuples, rejected_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "posting_tuple_lines")


def collect_posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gap-encoded list per term over every accepted tuple line, repeats kept."""
    return L.gap_encoded_lists(accepted_tuples(_lines(spark, data_dir)))


def collect_posting_lists_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists with one posting per distinct parsed tuple.

    Equal tuples share their term and block, so the dedup happens inside the
    list aggregation (``collect_set``) with no extra shuffle.
    """
    tuples = accepted_tuples(_lines(spark, data_dir))
    element = F.struct("doc_id", "tf", "doc_len")
    parts = tuples.groupBy("term", L.numeric_block().alias("_blk")).agg(
        F.sort_array(F.collect_set(element)).alias("_part")
    )
    whole = parts.groupBy("term").agg(F.sort_array(F.collect_list(F.struct("_blk", "_part"))).alias("_parts"))
    lists = whole.select("term", F.flatten(F.transform("_parts", lambda p: p["_part"])).alias("_sorted"))
    return lists.select("term", gap_encode("_sorted").alias("postings"))


def posting_tuple_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuple lines the list builder cannot parse, as given."""
    return rejected_lines(_lines(spark, data_dir))


# ---------------------------------------------------------------- oracles

PARSED_TUPLES_CTE = r"""
p0 AS (SELECT path, line_no, value,
              string_split(replace(replace(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END,
                                           '(', ''), ')', ''), ',') AS f
       FROM posting_tuple_lines),
p1 AS (SELECT *, len(f) >= 4 AND f[1] <> ''
              AND regexp_matches(f[2], '^[+-]?[0-9]+$') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
              AND regexp_matches(f[3], '^[+-]?[0-9]+$') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
              AND regexp_matches(f[4], '^[+-]?[0-9]+$') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AS ok
       FROM p0),
acc AS (SELECT f[1] AS term, CAST(f[2] AS BIGINT) AS doc_id, CAST(f[3] AS BIGINT) AS tf, CAST(f[4] AS BIGINT) AS doc_len
        FROM p1 WHERE ok)"""

COLLECT_POSTING_LISTS_SQL = f"""WITH {PARSED_TUPLES_CTE},
g AS (SELECT *, doc_id - lag(doc_id, 1, 0) OVER w AS gap, row_number() OVER w AS rn FROM acc
      WINDOW w AS (PARTITION BY term ORDER BY doc_id, tf, doc_len))
SELECT term, list({{'gap': gap, 'tf': tf, 'doc_len': doc_len}} ORDER BY rn) AS postings
FROM g GROUP BY term"""

COLLECT_POSTING_LISTS_DISTINCT_SQL = f"""WITH {PARSED_TUPLES_CTE},
d AS (SELECT DISTINCT term, doc_id, tf, doc_len FROM acc),
g AS (SELECT *, doc_id - lag(doc_id, 1, 0) OVER (PARTITION BY term ORDER BY doc_id, tf, doc_len) AS gap FROM d)
SELECT term, list({{'gap': gap, 'tf': tf, 'doc_len': doc_len}} ORDER BY doc_id, tf, doc_len) AS postings
FROM g GROUP BY term"""

POSTING_TUPLE_REJECTS_SQL = f"""WITH {PARSED_TUPLES_CTE}
SELECT path, line_no, value FROM p1 WHERE NOT coalesce(ok, false)"""
