"""The document message topic: records ``(msg_partition, msg_offset, ts, value)``.

A record is one ``(msg_partition, msg_offset)``; redelivered copies of it carry
the same columns and count once.  The payload is ``<doc_id> <text>``.  The
indexer tokenizes the whole payload and takes the first token as doc_id when
it is all digits and fits a bigint (so ``-7`` gives 7, ``1.5`` gives 15 and
``007`` gives 7).  Records that cannot become a document get a reason:

* ``null_value``  the payload is null;
* ``no_token``    the payload has no token (empty, white space, punctuation);
* ``bad_id``      the first token is not all digits or exceeds the bigint range.

A payload that is only an id is accepted with an empty document.

The id-prefixed line form (:func:`parse_id_prefixed`) instead takes the first
white-space separated field as the id before tokenizing, so ``-7`` stays -7.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import tokens
from termloom.operators.postings import with_columns_once

RECORD_KEY = ["msg_partition", "msg_offset"]


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per ``(msg_partition, msg_offset)``; works on batch and streaming input."""
    return messages.dropDuplicates(RECORD_KEY)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``doc_id, tokens, doc_len, reason``; reason is null for accepted records."""
    parsed = with_columns_once(messages, _all=tokens("value"))
    first = F.get(F.col("_all"), 0)
    n = F.size("_all")
    doc_id = F.when(first.rlike(r"^[0-9]+\z"), first.try_cast("bigint"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(n == 0, F.lit("no_token"))
        .when(doc_id.isNull(), F.lit("bad_id"))
    )
    rest = F.slice(F.col("_all"), 2, F.greatest(n - 1, F.lit(0)))
    return parsed.select(
        *messages.columns,
        doc_id.alias("doc_id"),
        rest.alias("tokens"),
        F.greatest(n - 1, F.lit(0)).cast("bigint").alias("doc_len"),
        reason.alias("reason"),
    ).drop("_all")


def accepted_documents(parsed: DataFrame) -> DataFrame:
    """Parsed records that became documents, without the reason column."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """``(msg_partition, msg_offset, value, reason)`` of records that cannot become documents."""
    return parsed.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "value", "reason")


def parse_id_prefixed(messages: DataFrame) -> DataFrame:
    """Add ``doc_id, tokens, doc_len, reason`` for ``<id><white space><text>`` lines.

    The first field (split at space, tab, LF, VT, FF, CR) is the id when it is
    an optionally signed decimal integer in bigint range.  A null value, one
    starting with white space, or another first field is rejected as
    ``bad_id`` (``null_value`` for null).
    """
    pieces = F.split(F.col("value"), r"[ \t\n\x0B\f\r]+", -1)
    parsed = messages.withColumn("_p", pieces)
    first = F.get(F.col("_p"), 0)
    doc_id = F.when(first.rlike(r"^[+-]?[0-9]+\z"), first.try_cast("bigint"))
    n = F.size("_p")
    rest = F.array_join(F.slice(F.col("_p"), 2, F.greatest(n - 1, F.lit(0))), " ")
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).when(doc_id.isNull(), F.lit("bad_id"))
    toks = F.when(reason.isNull(), tokens(rest))
    return parsed.select(
        *messages.columns,
        doc_id.alias("doc_id"),
        toks.alias("tokens"),
        F.size(toks).cast("bigint").alias("doc_len"),
        reason.alias("reason"),
    ).drop("_p")


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka source rows to ``(msg_partition, msg_offset, ts, value)``."""
    return records.select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_message_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The topic as a stream from its earliest record (needs the Kafka connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return from_kafka(raw)


def read_message_snapshot(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The topic from its earliest record to its end at start, as a batch (needs the Kafka connector)."""
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )
    return from_kafka(raw)


def in_file_order(lines: DataFrame, partitions: int) -> DataFrame:
    """``(partition, value)`` records of ``(path, line_no, value)`` lines, sorted so that a file's lines keep their order.

    All lines of a file go to one topic partition and one task, in line order.
    """
    placed = lines.withColumn("partition", F.pmod(F.xxhash64("path"), F.lit(partitions)).cast("int"))
    return placed.repartition("partition").sortWithinPartitions("partition", "path", "line_no").select("partition", F.col("value").cast("string").alias("value"))


def publish_messages(lines: DataFrame, servers: str, topic: str, partitions: int) -> None:
    """Write ``(path, line_no, value)`` lines to a topic of so many partitions, as keyless records in file order (needs the Kafka connector)."""
    in_file_order(lines, partitions).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
