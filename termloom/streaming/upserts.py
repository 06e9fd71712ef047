"""A documents table, and its index, kept current by a message stream.

Documents are dealt into buckets by doc_id.  A micro-batch merges its records
into the buckets that they touch and writes those again, under
``batch_id=<n>/bucket=<b>``; the others stay as they are.  The newest version
of every bucket is the current table.  Earlier versions are only read, so a
batch replayed after a restart merges into the same state and replaces its own
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termloom.operators.postings import postings_from_tokens
from termloom.sources.messages import accepted_documents, parse_messages, rejected_records
from termloom.streaming.runner import for_each_batch, make_folder, read_batches, write_batch

#: More buckets make each merge rewrite less when few documents change.
BUCKETS = 32
DOCUMENTS = "doc_id bigint, tokens array<string>, doc_len bigint, ts timestamp, msg_partition int, msg_offset bigint"
POSTINGS = "term string, doc_id bigint, tf bigint, doc_len bigint"


def _newest(versions: DataFrame) -> DataFrame:
    """``(bucket, batch_id)``: one row per bucket."""
    return versions.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))


def _documents(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/documents", f"{DOCUMENTS}, bucket int")


def latest_documents(documents: DataFrame) -> DataFrame:
    """One document per doc_id and bucket: the record with the greatest (ts, msg_partition, msg_offset)."""
    order = F.struct("ts", "msg_partition", "msg_offset")
    winner = documents.groupBy("bucket", "doc_id").agg(
        F.max_by(F.struct("tokens", "doc_len", "ts", "msg_partition", "msg_offset"), order).alias("w"))
    return winner.select("doc_id", "w.*", "bucket")


def upsert_documents(messages: DataFrame, out_dir: str, checkpoint: str, index: bool = False, buckets: int = BUCKETS) -> StreamingQuery:
    """Merge a message stream into ``out_dir/documents``; with ``index``, also their postings into ``out_dir/postings``.

    Rejected records go to ``out_dir/rejects``.  A redelivered copy merges into
    the same document, so no state is kept for records already seen.
    ``buckets`` must not change between runs.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.hash("doc_id"), F.lit(buckets)).alias("bucket")
        updates = accepted_documents(batch).select("doc_id", "tokens", "doc_len", "ts", "msg_partition", "msg_offset", bucket)
        earlier = _documents(spark, out_dir).where(F.col("batch_id") < batch_id)
        touched = _newest(earlier).join(updates.select("bucket").distinct(), on="bucket")
        stored = earlier.join(touched, on=["bucket", "batch_id"]).select(updates.columns)
        merged = latest_documents(stored.unionByName(updates))
        write_batch(merged.repartition("bucket"), f"{out_dir}/documents", batch_id, partition_by=("bucket",))
        if index:
            written = _documents(spark, out_dir).where(F.col("batch_id") == batch_id)
            postings = postings_from_tokens(written.select("doc_id", "tokens", "doc_len", "bucket"), keep=("bucket",))
            write_batch(postings.repartition("bucket"), f"{out_dir}/postings", batch_id, partition_by=("bucket",))
        write_batch(rejected_records(batch).distinct(), f"{out_dir}/rejects", batch_id)

    for folder in ("documents", "rejects", *(["postings"] if index else [])):
        make_folder(messages.sparkSession, f"{out_dir}/{folder}")
    return for_each_batch(parse_messages(messages), merge, checkpoint)


def current_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(doc_id, tokens, doc_len, ts, msg_partition, msg_offset)``, one row per doc_id."""
    versions = _documents(spark, out_dir)
    return versions.join(_newest(versions), on=["bucket", "batch_id"]).drop("bucket", "batch_id")


def current_postings(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(term, doc_id, tf, doc_len)`` of the current documents.  A bucket's documents tell which postings are current, as it may have none."""
    postings = read_batches(spark, f"{out_dir}/postings", f"{POSTINGS}, bucket int")
    return postings.join(_newest(_documents(spark, out_dir)), on=["bucket", "batch_id"]).drop("bucket", "batch_id")
