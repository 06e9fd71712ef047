"""Text and table sinks.

Outputs are folders of part files written by many tasks, never one file
gathered on one machine.  Batch writers overwrite their output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from termloom.functions.encoding import collection_stats_line, posting_list_line, posting_tuple_line


def write_posting_tuples(postings: DataFrame, path: str) -> None:
    """``(term,doc_id,tf,doc_len)`` lines, overwriting ``path``."""
    postings.select(posting_tuple_line("term", "doc_id", "tf", "doc_len").alias("value")).write.mode(
        "overwrite"
    ).text(path)


def write_posting_lists(lists: DataFrame, path: str) -> None:
    """``(term,[[gap, tf, doc_len], ...])`` lines, overwriting ``path``."""
    lists.select(posting_list_line("term", "postings").alias("value")).write.mode("overwrite").text(path)


def write_sharded_posting_lists(lists: DataFrame, path: str) -> None:
    """Posting list lines with one folder ``shard=<n>`` per shard, overwriting ``path``."""
    lines = lists.select("shard", posting_list_line("term", "postings").alias("value"))
    lines.write.mode("overwrite").partitionBy("shard").text(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """One text line per row from the column ``line`` or ``value``, overwriting ``path``."""
    column = "line" if "line" in lines.columns else "value"
    lines.select(lines[column].alias("value")).write.mode("overwrite").text(path)


def write_collection_stats(stats: DataFrame, path: str) -> None:
    """The ``(DocInfo,total_docs,avgdl)`` line(s), overwriting ``path``."""
    stats.select(collection_stats_line("name", "total_docs", "avgdl").alias("value")).coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Parquet table, overwriting ``path``; ``partition_by`` puts each key in its own folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
