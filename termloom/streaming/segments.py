"""A message index kept as segments of growing size.

Each day's postings become a segment.  As long as the two latest segments hold
equally many days, they are merged, so after n days there are about log n
segments and each posting was rewritten about log n times.

A segment is a folder ``<first day>_<last day>_<days>``.  A merged segment
covers the dates of those it replaces, and a reader ignores covered ones.  So a
run adds one folder and changes nothing else: stopped before it is complete, it
leaves the index as it was, and the next run writes it anew.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.encoding import POSTING_STRUCT, gap_encode
from termloom.operators.lists import posting_lists

_SEGMENT = f"term string, postings array<{POSTING_STRUCT}>"


class Segment(NamedTuple):
    first_day: date
    last_day: date
    n_days: int

    @property
    def name(self) -> str:
        return f"{self.first_day}_{self.last_day}_{self.n_days}"


def segments(spark: SparkSession, root: str) -> list[Segment]:
    """The complete segments that no larger one covers, in date order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    complete = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")) or []
    found = []
    for status in complete:
        first, last, n = status.getPath().getParent().getName().split("_")
        found.append(Segment(date.fromisoformat(first), date.fromisoformat(last), int(n)))
    kept: list[Segment] = []
    for s in sorted(found, key=lambda s: (s.first_day, -s.n_days)):
        if not kept or s.last_day > kept[-1].last_day:
            kept.append(s)
    return kept


def add_day(postings: DataFrame, root: str, day: date) -> None:
    """Add the ``(term, doc_id, tf, doc_len)`` postings of a day, which must be complete and later than all in the index.

    A day that the index already holds is left alone, so a run can be repeated.
    """
    spark = postings.sparkSession
    current, new = segments(spark, root), Segment(day, day, 1)
    if current and day <= current[-1].last_day:
        return
    lists = posting_lists(postings)
    while current and current[-1].n_days == new.n_days:
        last = current.pop()
        lists = lists.unionByName(spark.read.schema(_SEGMENT).parquet(f"{root}/{last.name}"))
        new = Segment(last.first_day, day, 2 * new.n_days)
    if new.n_days > 1:
        lists = lists.groupBy("term").agg(F.sort_array(F.flatten(F.collect_list("postings"))).alias("postings"))
    lists.repartitionByRange("term").sortWithinPartitions("term").write.mode("overwrite").parquet(f"{root}/{new.name}")


def read_segments(spark: SparkSession, root: str) -> DataFrame:
    """``(first_day, last_day, n_days, term, postings)``: gap-encoded lists of all segments."""
    out = spark.createDataFrame([], f"first_day date, last_day date, n_days int, {_SEGMENT}")
    for s in segments(spark, root):
        out = out.unionByName(spark.read.schema(_SEGMENT).parquet(f"{root}/{s.name}").select(
            F.lit(s.first_day).alias("first_day"), F.lit(s.last_day).alias("last_day"), F.lit(s.n_days).alias("n_days"), "term", "postings"))
    return out.withColumn("postings", gap_encode("postings"))
