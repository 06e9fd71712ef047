"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a 36-bit hash.  Sizes are summed by source and by the first
12 bits; the cumulated sums show in which of the 4,096 cells a source's budget
runs out.  Only that boundary cell is summed again by the next 12 bits, and
once more by the last 12.  The result is one threshold per source, and a
document is taken once more when its hash lies below it.  Thresholds are
nested: a larger budget only adds documents.

Everything here is DataFrame functions; per-source tables are staged, so the
planner knows their size and broadcasts them only while they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.llm.common import WORD_PATTERN, row_key, table
from termloom.sources.staging import stage

#: Weights of the sources in code point order, repeating; a source is repeated at most this many times.
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
LEVELS, BITS = 3, 12


def word_count(text: F.Column) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN + "+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target)``: the total of all sizes, shared by weight.

    No target exceeds ``repeats`` times its source; what a source cannot take
    is shared again among the others.  Sources that fill up are those with the
    smallest limit per weight, so one pass in that order finds the final share.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    before = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(repeats)).withColumn(
        "fill", F.col("limit") / F.col("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    share = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    shared = ranked.withColumn("share", share).withColumn("full", F.col("fill") <= F.col("share"))
    # The first source that is not full has the largest share of those that are not.
    final = F.max(F.when(~F.col("full"), F.col("share"))).over(everything)
    return shared.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(final * F.col("weight")).alias("target"))


def _boundary(cells: DataFrame) -> DataFrame:
    """From ``(source, need, prefix, cell, size)``: the cell where the cumulated size reaches ``need``, and what is still needed there."""
    order = Window.partitionBy("source").orderBy("cell")
    filled = cells.withColumn("upto", F.sum("size").over(order))
    reached = filled.where((F.col("need") > F.col("upto") - F.col("size")) & (F.col("need") <= F.col("upto")) & (F.col("size") > 0))
    return reached.select("source", (F.col("prefix") * (1 << BITS) + F.col("cell")).alias("prefix"),
                          (F.col("need") - F.col("upto") + F.col("size")).alias("need"), F.col("size").alias("cell_size"))


def thresholds(sized: DataFrame) -> DataFrame:
    """Per source of ``(source, size, mark)``: ``source_size``, ``target``, whole ``repeats`` and the hash threshold ``below`` for one more."""
    first = sized.groupBy("source", F.shiftright("mark", BITS * (LEVELS - 1)).alias("cell")).agg(F.sum("size").alias("size"))
    first = stage(first, "mix_cells")
    totals = source_targets(first.groupBy("source").agg(F.sum("size").alias("source_size")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    budget = stage(totals.withColumn("repeats", whole).withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size")), "mix_budget")
    need = budget.select(F.col("source").alias("s"), F.col("rest").alias("need"))
    cells = first.join(need, F.col("source").eqNullSafe(F.col("s"))).withColumn("prefix", F.lit(0).cast("long"))
    edge = stage(_boundary(cells), "mix_edge")
    for level in range(1, LEVELS):
        shift = BITS * (LEVELS - 1 - level)
        at = edge.select(F.col("source").alias("s"), "prefix", "need")
        inside = sized.join(at, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("mark", shift + BITS) == F.col("prefix")))
        cells = inside.groupBy("source", "prefix", "need", F.shiftright("mark", shift).bitwiseAND((1 << BITS) - 1).alias("cell")).agg(
            F.sum("size").alias("size"))
        edge = stage(_boundary(cells), "mix_edge")
    # The last cell holds one document or equal rows: it is taken when that ends nearer to the target.
    cut = edge.select(F.col("source").alias("s"), (F.col("prefix") + (F.col("need") * 2 >= F.col("cell_size")).cast("long")).alias("below"))
    joined = budget.join(cut, F.col("source").eqNullSafe(F.col("s")), "left")
    return stage(joined.select("source", "source_size", "target", "repeats", F.coalesce("below", F.lit(0)).alias("below")), "mix_thresholds")


def _mark() -> F.Column:
    return F.shiftrightunsigned(row_key(), 64 - BITS * LEVELS)


def _with_copies(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    cuts = cuts.withColumnRenamed("source", "s")
    copies = F.col("repeats") + (F.col("mark") < F.col("below")).cast("long")
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("s"))).withColumn("copies", copies)


def mix(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` as often as the mix takes them: not at all, once, or up to three times.

    Documents without words have size 0 and follow their hash like others.
    Column names of ``docs`` cannot clash: rows travel as one struct.
    """
    rows = docs.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"), _mark().alias("mark"))
    cuts = thresholds(stage(rows.select("source", "size", "mark"), "mix_sizes"))
    taken = _with_copies(rows, cuts).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with the size and target of its source."""
    docs = table(spark, data_dir, "documents")
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _mark().alias("mark")), "mix_sizes")
    return _with_copies(sized, thresholds(sized.select("source", "size", "mark"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
