"""Splits an index by term into ranges that hold nearly equal numbers of postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.sources.staging import stage


def balanced_ranges(frequencies: DataFrame, n_shards: int) -> DataFrame:
    """``(shard, first_term, last_term, n_terms, n_postings)``: at most ``n_shards`` ranges of ``(term, doc_freq)``.

    A term goes to the shard that the postings before it have reached, so no
    shard exceeds an equal part by more than its last term.  Postings are
    added up inside sorted partitions and then over one row per partition.
    """
    ordered = frequencies.repartitionByRange("term").sortWithinPartitions("term").select("term", "doc_freq", F.monotonically_increasing_id().alias("at"))
    terms = stage(ordered, "ordered_terms").withColumn("part", F.shiftright("at", 33))
    parts = terms.groupBy("part").agg(F.sum("doc_freq").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"), F.sum("n").over(Window.partitionBy()).alias("total"))
    inside = F.sum("doc_freq").over(Window.partitionBy("part").orderBy("at"))
    placed = terms.join(bases, "part").withColumn("before", F.col("base") + inside - F.col("doc_freq"))
    ranges = placed.groupBy(F.expr(f"before * {int(n_shards)} div total").alias("cut")).agg(
        F.min("term").alias("first_term"), F.max("term").alias("last_term"), F.count("*").alias("n_terms"), F.sum("doc_freq").alias("n_postings"))
    return ranges.select((F.row_number().over(Window.orderBy("cut")) - 1).cast("int").alias("shard"), "first_term", "last_term", "n_terms", "n_postings")


def write_shards(postings: DataFrame, ranges: DataFrame, path: str) -> None:
    """Store each shard's postings in a folder of its own, ``shard=<n>``, in term order.  ``ranges`` has one row per shard."""
    starts = F.array(*[F.lit(r.first_term) for r in ranges.orderBy("shard").select("first_term").collect()])
    sharded = postings.withColumn("shard", F.size(F.filter(starts, lambda first: first <= F.col("term"))) - 1)
    sharded.repartitionByRange("shard", "term", "doc_id").sortWithinPartitions("shard", "term", "doc_id").write.partitionBy("shard").parquet(path)
