"""Running streaming queries and their per-micro-batch outputs.

Micro-batch outputs written from ``foreachBatch`` go to
``<base>/batch_id=<n>`` with overwrite.  A restart on the same checkpoint
replays an uncommitted batch with the same id and the same input, so it
replaces that folder instead of adding a second copy: the outputs are exactly
once per batch.  Readers see all batches as one table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_until_available_done(writer: DataStreamWriter) -> StreamingQuery:
    """Process every record available at start, then stop; raise the query's error if any."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, base: str, batch_id: int, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").format(fmt).partitionBy(*partition_by).save(batch_folder(base, batch_id))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an output folder before its stream starts, so that a missing one later means lost output."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def read_batches(spark: SparkSession, base: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All micro-batch outputs under ``base`` with a ``batch_id`` column.

    Empty when the stream had no input; an error when ``base`` is missing.
    """
    df = spark.read.format(fmt).schema(f"{schema}, batch_id bigint").load(base)
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch until the available input is done."""
    def guarded(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.foreachBatch(guarded).option("checkpointLocation", checkpoint)
    return run_until_available_done(writer)


def latest_versions(versions: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The row with the greatest ``order`` per key, from a table of versioned rows."""
    others = [c for c in versions.columns if c not in keys]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in others])
