"""Passages that files share, whatever their line breaks: quotations, copied chapters, boilerplate.

A file is read as one run of tokens.  Every ten consecutive tokens are hashed,
and a hash seen in two files marks its ten tokens as shared; neighbouring
shared tokens form a passage.  Files are cut into blocks of tokens that
overlap by nine, so one huge file is hashed by many tasks and no ten tokens
are lost at a cut.

A text may be shared as a whole, so what travels for each token is kept small:
files have numbers, a hash goes out with its place only and comes back with
the number of the other file, and marks become runs before anything else is
done with them.  Names and lines are looked up for finished passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.text import tokens
from termloom.operators.ordered import exclusive_running, exclusive_running_sum, previous_value
from termloom.operators.postings import with_columns_once
from termloom.sources.staging import stage

GRAM = 10
# Tokens per block of a file.
TOKEN_BLOCK = 4096
# Lines and token places per block of the ordered scans.
LINE_BLOCK, PLACE_BLOCK = 1 << 16, 1 << 20
# Odd factors of the ten token hashes in the two sums that identify ten tokens.
MIX = np.random.default_rng(10).integers(0, 1 << 63, (2, GRAM), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def token_blocks(lines: DataFrame, block: int = TOKEN_BLOCK) -> DataFrame:
    """``(file, base, words, lines)``: each file's tokens from place ``base`` on, parted by spaces, and where its lines start.

    ``lines`` have ``(file, line_no, words, n)``, their ``n`` tokens parted by spaces.
    """
    placed = exclusive_running_sum(lines, ["file"], "line_no", "n", "start", LINE_BLOCK)
    first = F.greatest(F.expr(f"(start - {GRAM - 1}) div {block}"), F.lit(0))
    spread = placed.withColumn("base", F.explode(F.sequence(first * block, F.col("start") + F.col("n") - 1, F.lit(block).cast("bigint"))))
    skipped = F.greatest(F.col("base") - F.col("start"), F.lit(0))
    upto = F.least(F.col("base") + block + GRAM - 1 - F.col("start"), F.col("n"))
    cut = F.array_join(F.slice(F.split("words", " "), (skipped + 1).cast("int"), (upto - skipped).cast("int")), " ")
    part = F.when((skipped == 0) & (upto == F.col("n")), F.col("words")).otherwise(cut)
    parts = spread.select("file", "base", "start", "line_no", part.alias("words")).repartition("file", "base").groupBy("file", "base").agg(
        F.sort_array(F.collect_list(F.struct("start", "line_no", "words"))).alias("parts"))  # at most one part per token of the block
    starts = F.transform("parts", lambda p: F.struct(p["start"].alias("start"), p["line_no"].alias("line_no")))
    return parts.select("file", "base", F.array_join("parts.words", " ").alias("words"), starts.alias("lines"))


def _hash_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every ten consecutive tokens of ``(file, base, hashes)`` as a 96-bit key with their place."""
    for batch in batches:
        for file, base, hashes in zip(*batch.columns):
            h = hashes.values.to_numpy().view(np.uint64)
            n = len(h) - GRAM + 1
            if n > 0:
                a, b = (sum(h[j:n + j] * m for j, m in enumerate(mix)) for mix in MIX)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, file.as_py(), dtype=np.int32)), pa.array(np.arange(n) + base.as_py()), pa.array(a.view(np.int64)),
                                                  pa.array((b >> np.uint64(32)).astype(np.uint32).view(np.int32))], ["file", "place", "key_a", "key_b"])


def _runs(marks: DataFrame) -> DataFrame:
    """``(file, first, last, other)``: neighbouring marks ``(file, place, other)`` of one block of places as one row."""
    near = Window.partitionBy("file", "_blk").orderBy("place")
    blocked = marks.withColumn("_blk", F.expr(f"place div {PLACE_BLOCK}")).repartition("file", "_blk")
    begins = F.coalesce(F.col("place") - F.lag("place").over(near) > GRAM, F.lit(True)).cast("int")
    runs = blocked.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(near.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("file", "_blk", "_run").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.min("other").alias("other")).drop("_blk", "_run")


def shared_passages(lines: DataFrame, block: int = TOKEN_BLOCK) -> DataFrame:
    """``(path, start, n_tokens, first_line, last_line, other_path)`` for every passage of ``lines`` (path, line_no, text) found in another file.

    ``start`` counts the file's tokens from 0.  ``other_path`` is the first by
    name of the files that hold ten consecutive tokens of the passage.  Null
    texts have no tokens; lines without a path belong to no file.
    """
    paths = lines.select("path").where("path is not null").distinct()
    files = stage(paths.select("path", F.row_number().over(Window.orderBy("path")).alias("file")), "files")  # one row per file, numbered by name
    worded = with_columns_once(lines.select("path", "line_no", "text"), words=tokens("text")).where(F.size("words") > 0)
    counted = stage(worded.join(files, on="path").select("file", "line_no", F.array_join("words", " ").alias("words"), F.size("words").cast("bigint").alias("n")), "line_words")
    blocks = stage(token_blocks(counted, block), "token_blocks")

    hashed = blocks.select("file", "base", F.transform(F.split("words", " "), lambda w: F.xxhash64(w)).alias("hashes"))
    grams = hashed.mapInArrow(_hash_grams, "file int, place long, key_a long, key_b int")
    alike = Window.partitionBy("key_a", "key_b")
    first = grams.withColumn("one", F.min("file").over(alike))
    both = first.withColumn("next", F.min(F.when(F.col("file") != F.col("one"), F.col("file"))).over(alike)).where("next is not null")
    runs = stage(_runs(both.select("file", "place", F.when(F.col("file") == F.col("one"), F.col("next")).otherwise(F.col("one")).alias("other"))), "shared_runs")

    followed = previous_value(runs, ["file"], "first", "last", "_before", PLACE_BLOCK)
    begins = F.col("_before").isNull() | (F.col("first") - F.col("_before") > GRAM)
    headed = stage(followed.withColumn("head", F.when(begins, F.col("first"))).drop("_before"), "passage_heads")
    within = exclusive_running(headed, ["file"], "first", "head", "_earlier", PLACE_BLOCK, how="max")
    passages = stage(within.groupBy("file", F.coalesce("head", "_earlier").alias("start")).agg(
        (F.max("last") + GRAM - 1).alias("end"), F.min("other").alias("other")), "passages")

    ends = passages.select("file", "start", F.explode(F.array("start", "end")).alias("place"))
    based = ends.withColumn("base", F.expr(f"place div {block} * {block}"))
    line = F.element_at(F.filter("lines", lambda p: p["start"] <= F.col("place")), -1)["line_no"]
    at = based.join(blocks.select("file", "base", "lines"), on=["file", "base"]).select("file", based["start"], line.alias("line_no"))
    found = at.groupBy("file", "start").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")).join(passages, on=["file", "start"])
    return found.join(files, on="file").join(files.select(F.col("file").alias("other"), F.col("path").alias("other_path")), on="other").select(
        "path", "start", (F.col("end") - F.col("start") + 1).alias("n_tokens"), "first_line", "last_line", "other_path")
