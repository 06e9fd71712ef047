"""Staged tables: intermediate results written once to shared storage.

A job that reads the same derived data in several branches (postings for
document frequencies and for the join back onto them) writes it once as
Parquet under the session's ``spark.checkpoint.dir`` and reads it back.  The
write cuts the lineage, so a lost executor costs a re-read instead of
re-tokenizing the corpus, and every branch scans columnar files with pruning.

Results returned by a job read their staged tables lazily.  Once the result
is written, :func:`release_staged` removes what this process staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.session import new_work_dir

_made: list[str] = []


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back."""
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/table"
    df.write.parquet(path)
    _made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def release_staged(spark: SparkSession) -> int:
    """Remove the tables staged by this process so far; returns how many.

    Call it after writing a job's result: DataFrames that still read a staged
    table fail afterwards.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _made:
        folder = jvm.org.apache.hadoop.fs.Path(_made.pop())
        removed += bool(folder.getFileSystem(conf).delete(folder, True))
    return removed
