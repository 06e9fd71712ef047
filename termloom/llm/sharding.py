"""Shards along a Hilbert curve over several metadata columns.

Language, source and length class are each cut into 16 steps holding similar
numbers of documents, and the three steps become one position on a Hilbert
curve.  Neighbours on the curve are close in every dimension, so runs of the
curve make files with narrow value ranges in all columns, and a filter on any
of them skips most files.  The curve is cut into shards whose row counts
differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from termloom.llm.common import row_key, table
from termloom.sources.staging import stage

SHARDS = 40
BITS = 4
#: Bytes counted for a row besides its text.
ROW_BYTES = 16


def hilbert_index(axes: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each column of ``axes`` (dimensions, points), every value below ``2**bits``."""
    x = axes.astype(np.int64).copy()
    n = len(x)
    for b in range(bits - 1, 0, -1):
        high, low = 1 << b, (1 << b) - 1
        for i in range(n):
            turned = (x[i] & high) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << b), (1 << b) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> b) & 1)
    return index


@F.pandas_udf(LongType())
def _curve(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.stack([a, b, c])))


def text_bytes(text: F.Column) -> F.Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _steps(measured: DataFrame, column: str) -> DataFrame:
    """Each distinct value of a column with its step: the share of rows with smaller values, in sixteenths."""
    counts = measured.groupBy(column).agg(F.sum("rows").alias("n"))
    below = F.sum("n").over(Window.orderBy(F.col(column).asc_nulls_last())) - F.col("n")
    step = F.floor(below * (1 << BITS) / F.sum("n").over(Window.partitionBy())).cast("int")
    return stage(counts.select(F.col(column).alias(f"{column}_value"), step.alias(f"{column}_step")), "steps")


def shard(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Columns ``shard`` and ``slot`` (gapless from 0) added to ``(row, lang, source, bytes, tie)``.

    ``row`` is carried along; ``tie`` orders documents at the same place of the
    curve, equal documents side by side.  Rows are sorted in ranges and
    numbered from the ranges' counts, so no task sees more than one range.
    """
    rows = rows.withColumn("length", F.floor(F.log2("bytes") * 4).cast("int"))
    dims = ("lang", "source", "length")
    measured = stage(rows.groupBy(*dims).agg(F.count("*").alias("rows")), "dimensions")
    for d in dims:
        steps = _steps(measured, d)
        rows = rows.join(steps, F.col(d).eqNullSafe(F.col(f"{d}_value"))).drop(f"{d}_value")
    placed = rows.withColumn("curve", _curve(*[F.col(f"{d}_step") for d in dims]))
    ranged = placed.repartitionByRange("curve", "tie").sortWithinPartitions("curve", "tie").select(
        "row", "curve", F.spark_partition_id().alias("run"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at"))
    ordered = stage(ranged, "curve")
    counts = ordered.groupBy("run").agg(F.count("*").alias("n"))
    runs = stage(counts.select("run", (F.sum("n").over(Window.orderBy("run")) - F.col("n")).alias("before"),
                               F.sum("n").over(Window.partitionBy()).alias("total")), "runs")
    rank, size, more = F.col("before") + F.col("at"), F.expr(f"total div {shards}"), F.col("total") % shards
    numbered = ordered.join(runs, on="run").select("row", "curve", rank.alias("rank"), size.alias("size"), more.alias("more"))
    head = F.expr("rank < (size + 1) * more")
    return numbered.select(
        "row", "curve",
        F.when(head, F.expr("rank div (size + 1)")).otherwise(F.expr("more + (rank - (size + 1) * more) div greatest(size, 1L)")).cast("int").alias("shard"),
        F.when(head, F.expr("rank % (size + 1)")).otherwise(F.expr("(rank - (size + 1) * more) % greatest(size, 1L)")).alias("slot"))


def _places(row: F.Column) -> list[F.Column]:
    return [row.alias("row"), F.col("lang"), F.col("source"), text_bytes(F.col("text")).alias("bytes"),
            F.struct(F.crc32(F.coalesce("text", F.lit(""))), row_key()).alias("tie")]


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All columns of ``docs`` in ``row``, with ``curve``, ``shard`` and ``slot``."""
    return shard(docs.select(*_places(F.struct("*"))), shards)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; the law is that row counts differ by one at most."""
    docs = table(spark, data_dir, "documents")
    narrow = F.struct("doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = shard(docs.select(*_places(narrow)))
    return placed.select("row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")
