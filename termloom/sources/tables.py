"""Table readers with fixed schemas.

Each reader names its columns and types up front (no inference), selects only
what the job needs so the Parquet scan prunes columns, and pushes the row
filters it can (``text IS NOT NULL``) into the scan.

Input parallelism: a large table arrives as many files and row groups, which
Spark already splits into many scan tasks.  For tables kept in a single row
group, which one task would read, the session setting
``spark.termloom.input.partitions`` deals rows out to that many partitions.
Without the setting every plan reads its scan as it is, whatever the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

BENCHMARK_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

CORPUS_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

CORPUS_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

POSTING_TUPLE_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

INPUT_PARTITIONS = "spark.termloom.input.partitions"

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "corpus_files": CORPUS_FILES_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "messages": MESSAGES_SCHEMA,
    "posting_tuple_lines": POSTING_TUPLE_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread_input: bool = True) -> DataFrame:
    """Read one of the project's tables with its fixed schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if spread_input else df


def stream_path(data_dir: str, name: str) -> str:
    """A pattern matching the table's files, whether it is one file or a folder of parts.

    A file stream source needs a folder or a glob, so a single-file table is
    named by a one-character class that matches only its own name.
    """
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's Parquet files as a stream: each new file is new input.

    A micro-batch takes all files that have arrived, or at most
    ``max_files_per_trigger`` of them when that is given.
    """
    return read_parquet_stream(spark, stream_path(data_dir, name), SCHEMAS[name], max_files_per_trigger)


def read_parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or glob) of Parquet files as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out to the number of partitions that the session asks for, if it does."""
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def deal_out(df: DataFrame, keys: list[str], rows: int | None, rows_per_task: int) -> DataFrame:
    """Shuffle rows by ``keys`` to the session's number of partitions, or to more if tasks would exceed ``rows_per_task``."""
    tasks = 0 if rows is None else rows // rows_per_task + 1
    more = tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if more else df.repartition(*keys)


def documents(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Documents with text, as ``(doc_id, text, *extra)``; null texts take no part."""
    df = (
        spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(data_dir, "documents"))
        .where(F.col("text").isNotNull())
        .select("doc_id", "text", *extra)
    )
    return spread(df)


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    df = (
        spark.read.schema(BENCHMARK_SCHEMA).parquet(table_path(data_dir, "benchmark"))
        .where(F.col("text").isNotNull())
    )
    return spread(df)
