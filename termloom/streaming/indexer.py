"""Stream indexing: messages or documents in, postings out.

The stream side does only per-record work: collapse redelivered copies (a
keyed dedup held in the state store), parse, tokenize and count terms inside
each row.  What needs the whole stream (sorted lists, windows closed by the
end of input, the latest record per doc_id) is computed in batch from what
the stream staged, so a list is emitted once, complete, instead of being held
in streaming state.

Staged outputs are exactly-once: Spark's file sink commits through its
metadata log, and ``foreachBatch`` outputs are replaced per batch id (see
:mod:`termloom.streaming.runner`).  Rejected records go to their own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termloom.functions.encoding import posting_tuple_line
from termloom.operators.postings import posting_occurrences, postings_from_tokens, term_frequencies
from termloom.sources.messages import (
    accepted_documents,
    distinct_records,
    parse_id_prefixed,
    parse_messages,
    rejected_records,
)
from termloom.sources.tables import spread
from termloom.sources.tuples import accepted_tuples
from termloom.streaming.runner import (
    for_each_batch,
    make_folder,
    read_batches,
    run_until_available_done,
    write_batch,
)

DOCUMENT_COLUMNS = "msg_partition int, msg_offset bigint, ts timestamp, doc_id bigint, tokens array<string>, doc_len bigint"
POSTING_COLUMNS = "term string, doc_id bigint, tf bigint, doc_len bigint, msg_partition int, msg_offset bigint, ts timestamp"
REJECT_COLUMNS = "msg_partition int, msg_offset bigint, value string, reason string"

FORMS = ("documents", "postings", "occurrences", "tuple_lines", "occurrence_lines")


def _parsed_records(messages: DataFrame, id_rule: str, dedup_within: str | None = None) -> DataFrame:
    if dedup_within is None:
        records = distinct_records(messages)
    else:
        # Copies arrive within the given delay of each other: the dedup state
        # expires with the watermark instead of growing with every record.
        records = messages.withWatermark("ts", dedup_within).dropDuplicatesWithinWatermark(
            ["msg_partition", "msg_offset"]
        )
    if id_rule == "token":
        return parse_messages(records)
    if id_rule == "prefix":
        return parse_id_prefixed(records)
    raise ValueError(f"unknown id rule {id_rule!r}")


def _postings(docs: DataFrame) -> DataFrame:
    return postings_from_tokens(docs, keep=("msg_partition", "msg_offset", "ts"))


def stage_messages(
    messages: DataFrame,
    out_dir: str,
    checkpoint: str,
    form: str | tuple[str, ...] = "postings",
    id_rule: str = "token",
    dedup_within: str | None = None,
) -> StreamingQuery:
    """Index a message stream into ``out_dir/<form>``, rejects into ``out_dir/rejects``.

    ``form`` is one or several of ``documents`` (parsed documents), ``postings`` (one per
    record and distinct term), ``occurrences`` (one per token occurrence), or
    ``tuple_lines`` / ``occurrence_lines`` (the same as ``(term,doc_id,tf,doc_len)``
    text lines).  ``id_rule`` is ``token`` (the id is the first token) or
    ``prefix`` (the id is the first white-space field).

    Redelivered copies of a record are collapsed with state kept for every
    record key.  ``dedup_within`` (e.g. ``"6 hours"``) bounds that state when
    copies are known to arrive within that event-time delay of each other.
    """
    forms = (form,) if isinstance(form, str) else form
    if not set(forms) <= set(FORMS):
        raise ValueError(f"unknown form in {forms!r}")
    parsed = _parsed_records(messages, id_rule, dedup_within)

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = accepted_documents(batch).select("msg_partition", "msg_offset", "ts", "doc_id", "tokens", "doc_len")
        for kind in forms:
            if kind == "documents":
                write_batch(docs, f"{out_dir}/{kind}", batch_id)
                continue
            postings = _postings(docs)
            if kind in ("occurrences", "occurrence_lines"):
                postings = posting_occurrences(postings)
            if kind.endswith("_lines"):
                lines = postings.select(posting_tuple_line("term", "doc_id", "tf", "doc_len").alias("value"))
                write_batch(lines, f"{out_dir}/{kind}", batch_id, fmt="text")
            else:
                write_batch(postings, f"{out_dir}/{kind}", batch_id)
        write_batch(rejected_records(batch), f"{out_dir}/rejects", batch_id)

    for folder in (*forms, "rejects"):
        make_folder(messages.sparkSession, f"{out_dir}/{folder}")
    return for_each_batch(parsed, handle, checkpoint)


def staged_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/documents", DOCUMENT_COLUMNS).drop("batch_id")


def staged_postings(spark: SparkSession, out_dir: str, form: str = "postings") -> DataFrame:
    return read_batches(spark, f"{out_dir}/{form}", POSTING_COLUMNS).drop("batch_id")


def staged_tuple_lines(spark: SparkSession, out_dir: str, form: str = "tuple_lines") -> DataFrame:
    """Staged text lines parsed back into ``(term, doc_id, tf, doc_len)``."""
    lines = read_batches(spark, f"{out_dir}/{form}", "value string", fmt="text")
    return accepted_tuples(lines.select("value"))


def staged_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rejects", REJECT_COLUMNS).drop("batch_id")


def stage_document_postings(documents: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Postings of a ``(doc_id, text)`` document stream, one folder per micro-batch under ``out_dir``.

    A batch
    replayed after a restart replaces its own folder, so no posting is
    emitted twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(term_frequencies(spread(batch)), out_dir, batch_id)

    make_folder(documents.sparkSession, out_dir)
    return for_each_batch(documents, handle, checkpoint)


def staged_document_postings(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(term, doc_id, tf, doc_len)`` written by :func:`stage_document_postings`."""
    return read_batches(spark, out_dir, "term string, doc_id bigint, tf bigint, doc_len bigint").drop("batch_id")


def read_file_sink(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Rows committed by a streaming file sink (uncommitted files are ignored)."""
    return spark.read.schema(schema).parquet(out_dir)

