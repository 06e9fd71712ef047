"""Collection figures of any period from one small summary per day.

A summary holds two sketches that can be merged: one estimates the number of
distinct terms, one the quantiles of document length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketch sizes: distinct terms within about 1%, length ranks within about 0.3%.
TERM_SKETCH, LENGTH_SKETCH = 14, 1000


def utc_day(ts: str):
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def daily_summaries(documents: DataFrame) -> DataFrame:
    """``(day, n_docs, n_tokens, terms, lengths)`` from staged ``(ts, tokens, doc_len)``; ``terms`` is null on a day without words."""
    days = documents.withColumn("day", utc_day("ts"))
    lengths = days.groupBy("day").agg(F.count("*").alias("n_docs"), F.sum("doc_len").alias("n_tokens"),
                                      F.kll_sketch_agg_bigint("doc_len", F.lit(LENGTH_SKETCH)).alias("lengths"))
    terms = days.select("day", F.explode("tokens").alias("term")).groupBy("day").agg(F.hll_sketch_agg("term", F.lit(TERM_SKETCH)).alias("terms"))
    return lengths.join(terms, "day", "left")


def period_statistics(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``(first_day, last_day, n_docs, n_tokens, n_terms, median_len, p99_len)`` for each distinct ``(first_day, last_day)``.

    Periods without a summary give no row.
    """
    days = periods.select("first_day", "last_day").distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(summaries, "day").groupBy("first_day", "last_day").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"), F.hll_union_agg("terms").alias("terms"),
        F.kll_merge_agg_bigint("lengths").alias("lengths"))
    return merged.select(
        "first_day", "last_day", "n_docs", "n_tokens", F.coalesce(F.hll_sketch_estimate("terms"), F.lit(0)).alias("n_terms"),
        *[F.kll_sketch_get_quantile_bigint("lengths", F.lit(p)).alias(name) for p, name in ((0.5, "median_len"), (0.99, "p99_len"))])
