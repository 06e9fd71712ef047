"""Batch jobs over the captured message topic: ``messages``.

Each record ``(msg_partition, msg_offset)`` counts once however often it was
redelivered.  Records parse into documents by the indexer's id rule (see
:mod:`termloom.sources.messages`); rejected records are listed with a reason
and take no further part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.ordered import exclusive_running, previous_value
from termloom.sources import tables
from termloom.sources.staging import stage
from termloom.sources.messages import (
    RECORD_KEY,
    accepted_documents,
    distinct_records,
    parse_messages,
    rejected_records,
)

# Offsets per block of the per-partition ordered scans.
OFFSET_BLOCK = 1 << 16


def message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of the topic snapshot."""
    return distinct_records(tables.read_table(spark, data_dir, "messages"))


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with doc_id, tokens, doc_len and the reject reason (null if accepted)."""
    return parse_messages(message_records(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot become a document, with the reason."""
    return rejected_records(parsed_records(spark, data_dir))


def message_snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One parsed document per accepted record of the snapshot."""
    docs = accepted_documents(parsed_records(spark, data_dir))
    return docs.select("msg_partition", "msg_offset", "ts", "doc_id", "tokens", "doc_len")


def message_length_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted record's doc_len minus the previous accepted record's in its partition."""
    # Staged: the blocked scan reads the (small) lengths twice.
    docs = stage(
        accepted_documents(parsed_records(spark, data_dir)).select(*RECORD_KEY, "doc_id", "doc_len"),
        "message_length_deltas/lengths",
    )
    with_prev = previous_value(docs, ["msg_partition"], "msg_offset", "doc_len", "_prev", OFFSET_BLOCK)
    return with_prev.select(
        *RECORD_KEY, "doc_id", "doc_len",
        (F.col("doc_len") - F.coalesce(F.col("_prev"), F.lit(0))).cast("bigint").alias("len_delta"),
    )


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose event time lags an earlier arrival of their partition, and by how much."""
    records = message_records(spark, data_dir).select(*RECORD_KEY, "ts")
    with_max = exclusive_running(records, ["msg_partition"], "msg_offset", "ts", "_max_prior", OFFSET_BLOCK, how="max")
    late = with_max.where(F.col("_max_prior") > F.col("ts"))
    seconds = (F.unix_micros("_max_prior") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return late.select(*RECORD_KEY, "ts", seconds.cast("double").alias("lateness_seconds"))


def message_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_ids carried by two or more accepted records, with their distinct payloads."""
    docs = accepted_documents(parsed_records(spark, data_dir))
    return (
        docs.groupBy("doc_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"), F.count_distinct("value").cast("bigint").alias("n_values"))
        .where(F.col("n_records") >= 2)
    )


def message_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: rows, records, redeliveries, offsets, gaps, rejects.

    Copies are counted while collapsing them (one shuffle on the record key);
    the per-partition roll-up then reads one row per record.
    """
    raw = tables.read_table(spark, data_dir, "messages")
    records = raw.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.first("value", ignorenulls=False).alias("value")
    )
    parsed = parse_messages(records)
    per_part = parsed.groupBy("msg_partition").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.min("msg_offset").cast("bigint").alias("min_offset"),
        F.max("msg_offset").cast("bigint").alias("max_offset"),
        F.sum(F.col("reason").isNotNull().cast("int")).cast("bigint").alias("rejected"),
    )
    return per_part.select(
        "msg_partition", "n_rows", "n_records",
        (F.col("n_rows") - F.col("n_records")).alias("redelivered"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("missing_offsets"),
        "rejected",
        (F.col("n_records") - F.col("rejected")).alias("accepted"),
    )


# ---------------------------------------------------------------- oracles

MESSAGE_DOCS_CTE = r"""
rec AS (SELECT DISTINCT msg_partition, msg_offset, ts, value FROM messages),
tk AS (SELECT *, regexp_extract_all(regexp_replace(lower(value), '[^a-z0-9_ \t\n\r\f]', '', 'g'), '[a-z0-9_]+') AS toks FROM rec),
cls AS (SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                       WHEN len(toks) = 0 THEN 'no_token'
                       WHEN NOT regexp_matches(toks[1], '^[0-9]+$') OR TRY_CAST(toks[1] AS BIGINT) IS NULL THEN 'bad_id'
                  END AS reason FROM tk),
acc AS (SELECT msg_partition, msg_offset, ts, value, CAST(toks[1] AS BIGINT) AS doc_id,
               toks[2:] AS tokens, (len(toks) - 1)::BIGINT AS doc_len
        FROM cls WHERE reason IS NULL)"""

MESSAGE_REJECTS_SQL = f"""WITH {MESSAGE_DOCS_CTE}
SELECT msg_partition, msg_offset, value, reason FROM cls WHERE reason IS NOT NULL"""

MESSAGE_SNAPSHOT_DOCUMENTS_SQL = f"""WITH {MESSAGE_DOCS_CTE}
SELECT msg_partition, msg_offset, ts, doc_id, tokens, doc_len FROM acc"""

MESSAGE_LENGTH_DELTAS_SQL = f"""WITH {MESSAGE_DOCS_CTE}
SELECT msg_partition, msg_offset, doc_id, doc_len,
       doc_len - lag(doc_len, 1, 0) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS len_delta
FROM acc"""

MESSAGE_LATENESS_SQL = """WITH rec AS (SELECT DISTINCT msg_partition, msg_offset, ts FROM messages),
m AS (SELECT *, max(ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mp FROM rec)
SELECT msg_partition, msg_offset, ts, ((epoch_us(mp) - epoch_us(ts)) / 1000000.0)::DOUBLE AS lateness_seconds
FROM m WHERE mp > ts"""

MESSAGE_ID_COLLISIONS_SQL = f"""WITH {MESSAGE_DOCS_CTE}
SELECT doc_id, count(*)::BIGINT AS n_records, count(DISTINCT value)::BIGINT AS n_values
FROM acc GROUP BY doc_id HAVING count(*) >= 2"""

MESSAGE_PARTITION_AUDIT_SQL = f"""WITH {MESSAGE_DOCS_CTE},
raw AS (SELECT msg_partition, count(*)::BIGINT AS n_rows FROM messages GROUP BY msg_partition),
r AS (SELECT msg_partition, count(*)::BIGINT AS n_records, min(msg_offset)::BIGINT AS min_offset,
             max(msg_offset)::BIGINT AS max_offset, count(reason)::BIGINT AS rejected
      FROM cls GROUP BY msg_partition)
SELECT msg_partition, n_rows, n_records, n_rows - n_records AS redelivered, min_offset, max_offset,
       max_offset - min_offset + 1 - n_records AS missing_offsets, rejected, n_records - rejected AS accepted
FROM raw JOIN r USING (msg_partition)"""
