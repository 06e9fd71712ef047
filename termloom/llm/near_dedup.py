"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct 5-word shingles.  Two documents are
linked when their sets have a Jaccard similarity of 0.75 or more, and every
connected component of linked documents is one group of near copies.

1. **Signature.**  Circulant MinHash needs two permutations instead of one per
   coordinate: the first scatters the shingles, the second orders them, and
   coordinate k uses the second one shifted circularly by k.  128 coordinates
   are cut into 32 bands of 4; a pair at the threshold misses every band with
   a probability of about 5 in a million.
2. **Copies.**  Documents with equal sets become one vertex, so a group of
   exact copies of any size costs one signature row in the search.
3. **Hubs.**  Each bucket compares its members with one hub, the member that
   meets most others over all its buckets.  A large group of near copies is
   joined by as many comparisons as it has members.
4. **The rest.**  Buckets that still hold several components compare members
   of different components in blocks of bounded size, first by signature and
   then by the smallest 512 shingle hashes, which for most texts is the whole
   set.  Only pairs that pass both leave the block, so a large group of texts
   that are alike but not alike enough costs no rows.  Nothing is capped or
   dropped.
5. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.common import row_key, table, utf8, word_hashes
from termloom.operators.components import connected_components
from termloom.sources.staging import stage

SHINGLE = 5
BANDS, ROWS = 32, 4
COORDS = BANDS * ROWS
#: Equal sketch bytes that a pair must show before its full sets are compared.  At the
#: threshold 96 of 128 are expected; fewer than 70 has a probability of about 1 in 10 million.
LEAST_EQUAL = 70
#: Smallest shingle hashes kept of a text for step 4, and the similarity that longer texts must show in them:
#: five standard deviations below the threshold.
LOWEST, LOWEST_SIMILARITY = 512, 0.65
#: Members compared in one block of a bucket, and links checked against one copy of a hub's text.
BLOCK, CHUNK = 1024, 256

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCATTER = np.uint64(0xD1342543DE82EF95)
_SHORT = np.uint64(0xA0761D6478BD642F)
_SHIFTS = np.arange(COORDS, dtype=np.uint32)[:, None]
_BAND_WEIGHTS = np.array([0x8CB92BA72F3D8DD7, 0xAEF17502108EF2D9, 0x9FB21C651E98DF25, 0xE7037ED1A0B428DB], dtype=np.uint64)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles; a shorter text is one shingle, an empty one has none."""
    h = word_hashes(text)
    if len(h) == 0:
        return h
    wide = min(SHINGLE, len(h))
    acc = np.zeros(len(h) - wide + 1, dtype=np.uint64)
    for j in range(wide):
        acc = (acc ^ (acc >> np.uint64(29))) * _STEP + h[j:len(h) - wide + 1 + j]
    if len(h) < SHINGLE:
        acc = acc * _SHORT + np.uint64(len(h))
    return np.unique(acc)


def _order(x: np.ndarray) -> np.ndarray:
    """The second permutation, in place: a bijection on 32-bit numbers (odd multipliers and shifts)."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """128 coordinates: the minimum of the second permutation, shifted by k, over the scattered shingles."""
    scattered = ((shingles * _SCATTER) >> np.uint64(32)).astype(np.uint32)
    low = np.full(COORDS, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(scattered), 512):
        np.minimum(low, _order(scattered[None, i:i + 512] + _SHIFTS).min(axis=1), out=low)
    return low


def _band_keys(sig: np.ndarray) -> np.ndarray:
    rows = sig.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP
    for j in range(ROWS):
        keys = (keys ^ (keys >> np.uint64(31)) ^ rows[:, j]) * _BAND_WEIGHTS[j]
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


SKETCH_SCHEMA = "row_key long, doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands, sketches = [], [], [], []
        for text in utf8(batch.column(2)):
            found = shingle_set(text)
            sizes.append(len(found))
            if len(found):
                sig = signature(found)
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                bands.append(_band_keys(sig))
                sketches.append(sig.astype(np.uint8).tobytes())
            else:
                for column in (keys, bands, sketches):
                    column.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["row_key", "doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _lowest(shingles: np.ndarray) -> bytes:
    return np.sort(((shingles * _SCATTER) >> np.uint64(32)).astype(np.uint32))[:LOWEST].tobytes()


COMPARED_SCHEMA = "a binary, b binary, linked boolean, low binary"


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by hub, the hub's own text first: yields whether each link holds on the full sets, and the lowest hashes of ``b``."""
    hub, base = None, None
    for batch in batches:
        rows = []
        for key, role, member, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(),
                                           batch.column(3).to_pylist(), utf8(batch.column(4))):
            if role == 0:
                if key != hub:
                    hub, base = key, shingle_set(text)
                    rows.append((hub, hub, False, _lowest(base)))
                continue
            other = shingle_set(text)
            small, large = (base, other) if len(base) <= len(other) else (other, base)
            at = np.searchsorted(large, small)
            at[at == len(large)] = 0
            common = int(np.count_nonzero(large[at] == small))
            rows.append((hub, member, 100 * common >= 75 * (len(base) + len(other) - common), _lowest(other)))
        columns = list(zip(*rows)) or [[]] * 4
        types = [pa.binary(), pa.binary(), pa.bool_(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["a", "b", "linked", "low"])


def _compared(pairs: DataFrame, rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(hub, set_key)`` compared on their full shingle sets.

    Each text travels to the chunks that need it; a hub's text is sent once per
    chunk of its members, so a hub of any size is spread over many tasks.
    """
    chunks = pairs.groupBy("hub").agg(F.ceil(F.count("*") / CHUNK).cast("long").alias("chunks"))
    chunked = pairs.join(chunks, on="hub").select("hub", "set_key", F.pmod(F.xxhash64("set_key"), "chunks").alias("chunk"))
    roles = chunked.select("hub", "chunk", F.lit(1).alias("role"), "set_key").unionByName(
        chunked.select("hub", "chunk", F.lit(0).alias("role"), F.col("hub").alias("set_key")).distinct())
    wanted = roles.join(rows, on="set_key").select("row_key", "hub", "chunk", "role", "set_key")
    texts = docs.select(row_key().alias("row_key"), "text").join(wanted, on="row_key")
    return (texts.select("hub", "chunk", "role", "set_key", "text").repartition("hub", "chunk")
            .sortWithinPartitions("hub", "chunk", "role").mapInArrow(_confirm, COMPARED_SCHEMA))


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two lists of lowest hashes allow the sets to be linked; exact while both lists are complete."""
    whole = len(a) < LOWEST and len(b) < LOWEST
    if not whole:  # beyond the shorter list's end nothing is known of its text
        end = min(x[-1] for x in (a, b) if len(x) == LOWEST)
        a, b = a[:np.searchsorted(a, end, "right")], b[:np.searchsorted(b, end, "right")]
    if not len(a) or not len(b):
        return False
    at = np.searchsorted(a, b)
    at[at == len(a)] = 0
    common = int(np.count_nonzero(a[at] == b))
    return common + whole >= (0.75 if whole else LOWEST_SIMILARITY) * (len(a) + len(b) - common)


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by block: yields pairs of different components that are alike."""
    def compare(rows: list) -> pa.RecordBatch:
        labels = np.unique([r[2] for r in rows], return_inverse=True)[1]
        largest = np.bincount(labels).argmax()
        order = np.argsort(labels == largest, kind="stable")  # its members come last and need no look at each other
        few, labels, rows = int(np.count_nonzero(labels != largest)), labels[order], [rows[i] for i in order]
        size, part = np.array([r[3] for r in rows], dtype=np.int64), np.array([r[6] for r in rows])
        marks = np.frombuffer(b"".join(r[4] for r in rows), dtype=np.uint8).reshape(-1, COORDS)
        low = [np.frombuffer(r[5], dtype=np.uint32) for r in rows]
        across = rows[0][0][1] != rows[0][0][2]
        a, b = [], []
        for i in range(few):
            fits = (labels != labels[i]) & (100 * np.minimum(size, size[i]) >= 75 * np.maximum(size, size[i]))
            fits[:i] = False
            if across:  # pairs within one part are compared in that part's own block
                fits &= part != part[i]
            at = np.flatnonzero(fits)
            for j in at[(marks[at] == marks[i]).sum(axis=1) >= LEAST_EQUAL]:
                if _alike(low[i], low[j]):
                    a.append(rows[i][1])
                    b.append(rows[j][1])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["hub", "set_key"])

    held: list = []
    for batch in batches:
        for bucket, first, second, *rest in zip(*(c.to_pylist() for c in batch.columns)):
            if held and held[0][0] != (bucket, first, second):
                yield compare(held)
                held = []
            held.append(((bucket, first, second), *rest))
    if held:
        yield compare(held)


def _unfinished(members: DataFrame, labels: DataFrame, sets: DataFrame, low: DataFrame) -> DataFrame:
    """Candidate pairs between different components that share a bucket."""
    labelled = members.join(labels.withColumnRenamed("v", "set_key"), on="set_key", how="left").withColumn(
        "label", F.coalesce("label", "set_key"))
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    rows = labelled.join(mixed.select("bucket"), on="bucket")
    full = rows.join(sets.select("set_key", "n_shingles", "sketch").join(low, on="set_key"), on="set_key")
    blocks = F.ceil(F.col("members") / BLOCK).cast("long")
    spread = full.withColumn("part", F.pmod(F.xxhash64("set_key"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return (spread.select("bucket", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
                          "set_key", "label", "n_shingles", "sketch", "low", "part")
            .repartition("bucket", "first", "second").sortWithinPartitions("bucket", "first", "second")
            .mapInArrow(_promising, "hub binary, set_key binary").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept, row_key, group_key)`` for every row of ``docs`` (doc_id, text, ...).

    ``component_id`` is the smallest doc_id of the group of near copies and
    ``kept`` marks that document.  Texts that are null or hold no word have no
    shingles and stand alone.  Rows without a doc_id take part in the search
    but name no group; such a row is kept when its whole group has no id.
    ``group_key`` names every group, with or without ids; it is null for texts
    without shingles.  Repeated rows are copies like any other.  Other columns are not read.
    """
    keyed = docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stage(keyed.mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
    sets = stage(
        sketches.where("set_key is not null").groupBy("set_key").agg(
            F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "shingle_sets")
    rows = sets.select("set_key", "row_key")

    banded = sets.select("set_key", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stage(banded.join(shared, on="bucket"), "buckets")
    meets = members.groupBy("set_key").agg(F.sum("members").alias("meets"))
    hubs = members.join(meets, on="set_key").groupBy("bucket").agg(F.max(F.struct("meets", "set_key")).alias("top"))
    spokes = stage(members.join(hubs.select("bucket", F.col("top.set_key").alias("hub")), on="bucket")
                   .where("hub != set_key").select("hub", "set_key").distinct(), "spokes")
    compared = stage(_compared(spokes, rows, docs), "compared")
    links = compared.where("linked").select("a", "b")
    labels = stage(connected_components(links), "labels")

    tried = spokes.unionByName(spokes.select(F.col("set_key").alias("hub"), F.col("hub").alias("set_key")))
    low = compared.groupBy(F.col("b").alias("set_key")).agg(F.first("low").alias("low"))  # of every text that shares a bucket
    more = stage(_unfinished(members, labels, sets, low).join(tried, on=["hub", "set_key"], how="left_anti"), "pairs")
    if not more.isEmpty():
        found = stage(_compared(more, rows, docs).where("linked").select("a", "b"), "compared")
        labels = stage(connected_components(links.unionByName(found)), "labels")

    grouped = sets.select("set_key", "first_id").join(labels.withColumnRenamed("v", "set_key"), on="set_key", how="left").select(
        "set_key", "first_id", F.coalesce("label", "set_key").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest, on="label").select("set_key", "component_id", F.col("label").alias("group_key"))
    named = sketches.select("doc_id", "n_shingles", "set_key", "row_key").join(groups, on="set_key", how="left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"), "row_key", "group_key")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies over the whole documents table."""
    return near_duplicates(table(spark, data_dir, "documents"))
