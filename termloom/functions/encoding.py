"""Posting list encodings and text renderings, as column expressions.

A posting is ``(doc_id, tf, doc_len)``.  A gap-encoded list replaces each
doc_id with its difference from the previous element's doc_id (the first from
a base, normally 0), so prefix sums restore the ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.text import col_of

POSTING_STRUCT = "struct<doc_id:bigint,tf:bigint,doc_len:bigint>"
GAP_STRUCT = "struct<gap:bigint,tf:bigint,doc_len:bigint>"
GAP_LIST = f"array<{GAP_STRUCT}>"


def gap_encode(postings: str, base: Column | int = 0) -> Column:
    """Gap-encode a sorted ``array<struct<doc_id, tf, doc_len>>`` column.

    ``postings`` must name a materialized column: the lambda reads the
    previous element of the same array.
    """
    arr = F.col(postings)
    base_col = base if isinstance(base, Column) else F.lit(base).cast("bigint")

    def encode(x: Column, i: Column) -> Column:
        prev = F.coalesce(F.get(arr, i - 1)["doc_id"], base_col)
        return F.struct(
            (x["doc_id"] - prev).cast("bigint").alias("gap"),
            x["tf"].cast("bigint").alias("tf"),
            x["doc_len"].cast("bigint").alias("doc_len"),
        )

    return F.transform(arr, encode)


def posting_list_line(term: Column | str, postings: Column | str) -> Column:
    """``(term,[[gap, tf, doc_len], ...])``: the posting list text line."""
    elems = F.transform(
        col_of(postings),
        lambda x: F.format_string("[%d, %d, %d]", x["gap"], x["tf"], x["doc_len"]),
    )
    return F.concat(F.lit("("), col_of(term), F.lit(",["), F.array_join(elems, ", "), F.lit("])"))


def posting_tuple_line(term, doc_id, tf, doc_len) -> Column:
    """``(term,doc_id,tf,doc_len)``: the posting tuple text line, no spaces."""
    return F.format_string("(%s,%d,%d,%d)", col_of(term), col_of(doc_id), col_of(tf), col_of(doc_len))


def collection_stats_line(name, total_docs, avgdl) -> Column:
    """``(DocInfo,total_docs,avgdl)``: the statistics text line."""
    return F.format_string("(%s,%d,%d)", col_of(name), col_of(total_docs), col_of(avgdl))


def vbyte_length(value: Column | str) -> Column:
    """Bytes of a value in variable-byte encoding (7 payload bits per byte).

    The value is read as an unsigned 64-bit integer, so a negative value
    takes 10 bytes and 0 takes 1.
    """
    v = col_of(value).cast("bigint")
    positive_bytes = F.lit(1)
    for k in range(1, 9):
        positive_bytes = positive_bytes + (v >= F.lit(1 << (7 * k))).cast("int")
    return F.when(v < 0, F.lit(10)).otherwise(positive_bytes).cast("bigint")
