"""Merkle manifest of a table: one digest vouches for all rows, and each row carries a short proof.

Every language is a tree over its rows in id order, and the roots of these
trees are the leaves of one more tree.  Trees are cut into blocks of 4,096
leaves.  Blocks are hashed level by level on their own; only their tops go on
to the next tier, so no task ever holds a whole tree.

Proofs use an octopus multiproof.  A block works out which nodes its leaves
need and cannot derive from each other, fetches each of these few nodes once,
derives all shared nodes above its leaves and reads every single proof off them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.llm.common import table
from termloom.sources.staging import stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels that are hashed in one go: a block has 2 to this power leaves.
TIER = 12
#: One row in so many is checked with a changed length, which its proof must expose.
TAMPERED_ONE_IN = 7
#: Nodes by (level, place), the level counted from the leaves.
Nodes = dict[tuple[int, int], str]

#: No tree has nodes above its root, so the root is the one node on a level wide enough for all leaves.
_IS_ROOT = "size <= shiftleft(1L, level)"


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def width(size: int, level: int) -> int:
    """Nodes on a level of a tree with ``size`` leaves."""
    return -(-size >> level)


def missing_nodes(places: Iterable[int], size: int) -> list[tuple[int, int]]:
    """The fewest nodes that, with the leaves at ``places``, give the root: siblings that these leaves do not lead to."""
    level, held, missing = 0, set(places), []
    while width(size, level) > 1:
        missing += sorted((level, p ^ 1) for p in held if p ^ 1 not in held and p ^ 1 < width(size, level))
        held = {p >> 1 for p in held}
        level += 1
    return missing


def derive(nodes: Nodes, size: int, level: int = 0, upto: int = 64) -> None:
    """Adds all nodes above those given whose children are known, up to the root or the level ``upto``."""
    row = sorted(p for at, p in nodes if at == level)
    while width(size, level) > 1 and level < upto:
        parents = dict.fromkeys(p >> 1 for p in row)
        for p in parents:
            pair = [nodes[level, q] for q in (2 * p, 2 * p + 1) if q < width(size, level)]
            nodes[level + 1, p] = digest(pair)
        level += 1
        row = sorted({*parents, *(p for at, p in nodes if at == level)})


def siblings(nodes: Nodes, place: int, size: int) -> list[tuple[int, str | None]]:
    """One leaf's proof: on each level its node's side (0 left, 1 right) and the other child of the same parent, if any."""
    path, level = [], 0
    while width(size, level) > 1:
        path.append((place & 1, nodes.get((level, place ^ 1))))
        place, level = place >> 1, level + 1
    return path


def fold(leaf: str, path: list[tuple[int, str | None]]) -> str:
    """The root that a leaf and its proof lead to."""
    for side, other in path:
        leaf = digest([leaf] if other is None else [other, leaf] if side else [leaf, other])
    return leaf


def _encoded(field: Column) -> Column:
    text = field.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(changed: Column | None = None) -> Column:
    """Digest of a row: each field as its length and value, so that no two rows read alike.  ``changed`` replaces n_chars."""
    return F.sha2(F.concat(*[_encoded(changed if name == "n_chars" and changed is not None else F.col(name)) for name in FIELDS]), 256)


def _in_order(leaves: DataFrame) -> DataFrame:
    """Adds ``place``, the row's number in its tree, and ``size``, the tree's leaves, to ``(tree, id, leaf, seen)``.

    Rows are sorted by range over all tasks; a small table of how many rows of
    each tree a task holds gives the number of its first one.
    """
    ranged = leaves.repartitionByRange("tree", "id", "leaf").sortWithinPartitions("tree", "id", "leaf")
    rows = stage(ranged.withColumn("at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("at", 33)
    runs = rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(F.col("tree").alias("t"), F.col("part").alias("p"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("size"))
    return rows.join(runs, F.col("tree").eqNullSafe(F.col("t")) & (part == F.col("p"))).select(
        "tree", "size", (F.col("at") + F.col("shift")).alias("place"), "id", "leaf", "seen")


def _blocks(leaves: DataFrame, tier: int) -> DataFrame:
    """``(tree, size, block, leaves)``: the rows of each block together."""
    grouped = leaves.groupBy("tree", "size", F.shiftright("place", tier).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "id", "leaf", "seen"))).alias("leaves"))
    return stage(grouped, "blocks")


def _rows(columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(columns.values())], list(columns))


def _tops(level: int, tier: int):
    """Hashes blocks of nodes on ``level`` and gives all nodes above them, up to ``tier`` levels higher."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, size, places, digests in zip(*(c.to_pylist() for c in batch.columns)):
                nodes: Nodes = {(level, p): d for p, d in zip(places, digests)}
                derive(nodes, size, level, level + tier)
                above = [(tree, size, at, p, d) for (at, p), d in nodes.items() if at > level or width(size, at) == 1]
                yield _rows({"tree": pa.string(), "size": pa.int64(), "level": pa.int32(), "place": pa.int64(), "digest": pa.string()}, above)
    return run


def _upper_nodes(blocks: DataFrame, tier: int) -> DataFrame:
    """``(tree, size, level, place, digest)``: the tops of all blocks and every node above them, tier by tier."""
    schema = "tree string, size long, level int, place long, digest string"
    inside = blocks.select("tree", "size", "leaves.place", "leaves.leaf").mapInArrow(_tops(0, tier), schema)
    nodes = stage(inside.where(f"level = {tier} or {_IS_ROOT}"), "nodes")
    largest, level, last = blocks.agg(F.max("size")).first()[0] or 0, tier, nodes
    while width(largest, level) > 1:
        below = last.where((F.col("level") == level) & (F.col("size") > 1 << level))
        groups = below.groupBy("tree", "size", F.shiftright("place", tier)).agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("n"))
        last = stage(groups.select("tree", "size", "n.place", "n.digest").mapInArrow(_tops(level, tier), schema), "nodes")
        nodes, level = nodes.unionByName(last), level + tier
    return nodes


def _asked(tier: int):
    """The nodes that each block needs from outside it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(tree, block, level, place) for tree, size, block, n in zip(*(c.to_pylist() for c in batch.columns))
                    for level, place in missing_nodes(range(block << tier, (block << tier) + n), size)]
            yield _rows({"tree": pa.string(), "block": pa.int64(), "level": pa.int32(), "place": pa.int64()}, rows)
    return run


def _with_missing(blocks: DataFrame, nodes: DataFrame, tier: int) -> DataFrame:
    """Adds ``fetched``: the nodes that each block's proofs need from outside it."""
    asked = blocks.select("tree", "size", "block", F.size("leaves")).mapInArrow(_asked(tier), "tree string, block long, level int, place long")
    known = nodes.select(F.col("tree").alias("t"), F.col("level").alias("l"), F.col("place").alias("p"), "digest")
    same = F.col("tree").eqNullSafe(F.col("t")) & (F.col("level") == F.col("l")) & (F.col("place") == F.col("p"))
    fetched = asked.join(known, same).groupBy(F.col("tree").alias("t"), F.col("block").alias("b")).agg(
        F.collect_list(F.struct("level", "place", "digest")).alias("fetched"))
    return blocks.join(fetched, F.col("tree").eqNullSafe(F.col("t")) & (F.col("block") == F.col("b")), "left").drop("t", "b")


def _proofs(leaves: list[dict], fetched: list[dict] | None, size: int) -> Iterator[tuple[dict, list[tuple[int, str | None]]]]:
    nodes: Nodes = {(n["level"], n["place"]): n["digest"] for n in fetched or []}
    nodes |= {(0, x["place"]): x["leaf"] for x in leaves}
    derive(nodes, size)
    for x in leaves:
        yield x, siblings(nodes, x["place"], size)


def _root_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, leaves, fetched in zip(*(c.to_pylist() for c in batch.columns)):
            rows = [(x["seen"], x["leaf"], fold(x["leaf"], path), [s for s, _ in path], [o for _, o in path]) for x, path in _proofs(leaves, fetched, size)]
            yield _rows({"t": pa.string(), "subroot": pa.string(), "root": pa.string(), "sides": pa.list_(pa.int32()), "others": pa.list_(pa.string())}, rows)


_RESULT = {"doc_id": pa.int64(), "leaf": pa.string(), "subroot": pa.string(), "root": pa.string(), "proof_sha256": pa.string(),
           "folded_root": pa.string(), "verified": pa.bool_()}


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, leaves, fetched, subroot, root, sides, others in zip(*(c.to_pylist() for c in batch.columns)):
            above, rows = list(zip(sides, others)), []
            for x, path in _proofs(leaves, fetched, size):
                path += above
                found = fold(x["seen"], path)
                rows.append((x["id"], x["leaf"], subroot, root, digest(o for _, o in path if o is not None), found, found == root))
            yield _rows(_RESULT, rows)


def verified_rows(docs: DataFrame, tier: int = TIER) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)`` for every row of a documents table.

    Rows of equal id are ordered by their digests; a null id comes first in its
    language, and null languages form the first tree.  Other columns take no
    part.  An empty table has no root and gives no rows.
    """
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % TAMPERED_ONE_IN == 0, F.lit(False))
    seen = F.when(tampered, leaf_digest(F.col("n_chars") + 1)).otherwise(leaf_digest())
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").cast("long").alias("id"), leaf_digest().alias("leaf"), seen.alias("seen"))
    blocks = _blocks(_in_order(leaves), tier)
    nodes = _upper_nodes(blocks, tier)
    tops = nodes.where(_IS_ROOT)
    # The trees' roots are few, one for each language.
    number, total = F.row_number().over(Window.orderBy("tree")) - 1, F.count("*").over(Window.partitionBy())
    roots = _blocks(tops.select(F.lit("").alias("tree"), total.alias("size"), number.cast("long").alias("place"), F.lit(0).cast("long").alias("id"),
                                F.col("digest").alias("leaf"), F.col("tree").alias("seen")), tier)
    paths = _with_missing(roots, _upper_nodes(roots, tier), tier).select("size", "leaves", "fetched").mapInArrow(
        _root_paths, "t string, subroot string, root string, sides array<int>, others array<string>")
    return _with_missing(blocks, nodes, tier).join(paths, F.col("tree").eqNullSafe(F.col("t"))).select(
        "size", "leaves", "fetched", "subroot", "root", "sides", "others").mapInArrow(
        _check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against rows of which some were changed."""
    return verified_rows(table(spark, data_dir, "documents"))
