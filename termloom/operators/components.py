"""Connected components of an edge table.

Alternates two steps until nothing changes.  The large step hangs every larger
neighbour of a vertex on the smallest vertex around it; the small step does
the same with the smaller neighbours.  Both keep components intact and turn
any graph into stars around each component's smallest vertex.  The number of
rounds grows with the logarithm of a component's diameter, so a chain of
thousands of links needs about a dozen rounds.  There is no round limit.

Each round is staged to shared storage: lineage stays short and a lost
executor costs one re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.sources.staging import stage


def _hang(links: DataFrame, include_self: bool) -> DataFrame:
    """For links ``(u, v)``: every v linked to the smallest vertex around its u."""
    low = F.min("v")
    roots = links.groupBy("u").agg((F.least(low, F.col("u")) if include_self else low).alias("m"))
    return links.join(roots, on="u")


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _hang(both, include_self=True).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_step(edges: DataFrame) -> DataFrame:
    hung = _hang(edges, include_self=False)
    moved = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
    # A vertex keeps its own link to m even when every v moved elsewhere.
    return hung.select(F.explode(F.array(F.struct(moved.alias("u"), F.col("m").alias("v")),
                                         F.struct(F.col("u"), F.col("m").alias("v")))).alias("e")).select("e.*").distinct()


def _state(edges: DataFrame) -> tuple:
    """Order-free summary of an edge set: equal sets give equal summaries."""
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"), F.sum(h.bitwiseAND(0xFFFFFFFF))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(v, label)``: each vertex of ``(a, b)`` edges with the smallest vertex of its component.

    Self-loops label their vertex with itself; edges with a null end are
    ignored.  Vertices may be of any ordered type.
    """
    pairs = edges.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs = stage(pairs, "components")
    loops = pairs.where("u = v").select("u")
    current = stage(pairs.where("u > v"), "components")
    before = _state(current)
    while before[0]:
        current = stage(_small_step(_large_step(current)), "components")
        after = _state(current)
        if after == before:
            break
        before = after
    linked = current.select(F.col("u").alias("v"), F.col("v").alias("label"))
    roots = current.select(F.col("v"), F.col("v").alias("label"))
    alone = loops.join(linked.select(F.col("v").alias("u")), on="u", how="left_anti").select(
        F.col("u").alias("v"), F.col("u").alias("label"))
    return linked.unionByName(roots).unionByName(alone).distinct()
