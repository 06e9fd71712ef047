"""Prepares a document table for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the
stage before it kept.  ``run`` writes every stage's result to shared storage
and reads it back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.llm import decontamination, mixing, near_dedup, quality, sharding
from termloom.llm.common import row_key, table
from termloom.sources.staging import stage


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality.train(docs, table(spark, data_dir, "labels"))
    return quality.with_quality(docs, model).where(F.col("quality_score") >= quality.ACCEPT).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies, the one with the smallest id; rows without an id come last.

    Texts without words have no near copies; of equal ones under one id, one row stays.
    """
    found = near_dedup.near_duplicates(docs).select("group_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key").alias("place"))
    alone = F.when(F.col("group_key").isNull(), F.col("place"))
    kept = found.groupBy("group_key", alone.alias("alone")).agg(F.min("place").alias("place")).select(
        F.col("place.row_key").alias("key"), F.col("place.doc_id").alias("kept_id"))
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias("key"), F.col("doc_id").cast("long").alias("id"))
    rows = keyed.join(kept, on=(keyed["key"] == kept["key"]) & keyed["id"].eqNullSafe(kept["kept_id"])).select("row", keyed["key"], "id")
    first = F.row_number().over(Window.partitionBy("key", "id").orderBy("key"))
    return rows.withColumn("nth", first).where("nth = 1").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.decontaminated(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents of each source as often as its target weight asks for."""
    return mixing.mix(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard and the slot in it to every document, in place of columns of these names."""
    return sharding.sharded(docs.drop("shard", "slot")).select("row.*", "shard", "slot")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name)
    return docs
