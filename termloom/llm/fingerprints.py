"""Document fingerprints that tell how much two versions of a text share.

A text is cut into short paragraphs of a few words where its own words say so,
so an edit changes only the paragraphs it touches.  The fingerprint is an
invertible Bloom lookup sketch of their digests (:mod:`termloom.llm.iblt`).
Subtracting two fingerprints and peeling the rest recovers the differing
paragraphs; when a sketch is too small for the difference, larger ones are made.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from termloom.llm import iblt
from termloom.llm.common import table

#: Cells in each part of a sketch beyond half a cell for each paragraph: in small sketches, keys often share all their cells.
SPARE_WIDTH = 8
#: A paragraph ends after a word whose hash is a multiple of this.
PARAGRAPH = 4
GROUP_CHARS = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def paragraphs(text: str) -> np.ndarray:
    """Distinct digests of the paragraphs; repeats are numbered, so they count too.  White space is not part of them."""
    found = text.encode().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    start = np.ones(len(h), dtype=bool)
    start[1:] = h[:-1] % np.uint64(PARAGRAPH) == 0
    before = np.where(start, np.uint64(1), np.roll(h, 1))
    digest = np.add.reduceat((h ^ (before >> np.uint64(7))) * (before | np.uint64(1)), np.flatnonzero(start))
    digest.sort()
    new = np.ones(len(digest), dtype=bool)
    new[1:] = digest[1:] != digest[:-1]
    at = np.arange(len(digest))
    return digest + (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64) * _MIX


def widths(sizes: np.ndarray) -> np.ndarray:
    """Cells per part, a power of two, from which a difference of ``sizes`` paragraphs can be recovered."""
    return 1 << np.ceil(np.log2(sizes / 2 + SPARE_WIDTH)).astype(np.int64)


@dataclass
class Sketches:
    """The sketches of many paragraph sets, one after the other, with the cells per part of each."""

    cells: tuple[np.ndarray, ...]
    width: np.ndarray

    @staticmethod
    def of(sets: list[np.ndarray]) -> "Sketches":
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        keys = np.concatenate(sets)
        return Sketches(iblt.sketch(keys, np.repeat(np.arange(len(sets)), sizes), np.ones(len(keys), np.int64), widths(sizes)), widths(sizes))

    def texts(self) -> list[str]:
        """Each sketch as text, the stored fingerprint."""
        packed = np.stack([c.view(np.uint64) for c in self.cells], axis=1)
        ends = np.cumsum(iblt.PLACES * self.width)
        return [base64.b64encode(packed[end - iblt.PLACES * w:end]).decode() for end, w in zip(ends, self.width)]

    @staticmethod
    def read(stored: list[str]) -> "Sketches":
        packed = [np.frombuffer(base64.b64decode(s), dtype=np.uint64).reshape(-1, 3) for s in stored]
        count, sums, checks = np.ascontiguousarray(np.concatenate(packed).T)
        return Sketches((count.view(np.int64), sums, checks), np.array([len(p) // iblt.PLACES for p in packed]))

    def differences(self, other: "Sketches") -> tuple[np.ndarray, np.ndarray]:
        """How many paragraphs differ between the sketches of each pair, and whether all of them were recovered."""
        width = np.minimum(self.width, other.width)
        pairs = zip(iblt.narrowed(self.cells, self.width, width), iblt.narrowed(other.cells, other.width, width))
        _, owner, _, whole = iblt.peel(*(x - y for x, y in pairs), width)
        return np.bincount(owner, minlength=len(width)), whole


def likeness(a: list[np.ndarray], b: list[np.ndarray], sketch_a: Sketches, sketch_b: Sketches) -> np.ndarray:
    """Share of paragraphs that both have, from 0 to 1; two empty texts are alike."""
    differ, whole = sketch_a.differences(sketch_b)
    total = np.array([len(x) + len(y) for x, y in zip(a, b)])
    again = np.flatnonzero(~whole)
    if len(again):
        differ[again] = sum(iblt.differences([a[i] for i in again], [b[i] for i in again], widths(total[again])))
    return np.where(total == 0, 1.0, 1 - differ / np.maximum(total, 1))


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by as many first characters of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(pairs: list[tuple]) -> pa.RecordBatch:
    ids, texts, following = zip(*pairs)
    changed = [edited(t, n) for t, n in zip(texts, following)]
    a, b, c = ([paragraphs(t) for t in some] for some in (texts, changed, following))
    of_a, of_b, of_c = map(Sketches.of, (a, b, c))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
         pa.array([sha256(t.encode()).hexdigest() for t in changed]), pa.array(of_a.texts()), pa.array(of_b.texts()),
         pa.array(likeness(a, b, of_a, of_b)), pa.array(likeness(a, c, of_a, of_c))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in document order, each range followed by the first document of the next range."""
    last, held, chars = None, [], 0
    for batch in batches:
        for run, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            if last is not None and last[0] == run:
                held.append((last[1], last[2], text))
                chars += len(last[2])
                if chars >= GROUP_CHARS:
                    yield _compare(held)
                    held, chars = [], 0
            last = None if guest else (run, doc_id, text)
    if held:
        yield _compare(held)


def compare_with_next(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprints of every text and of its edited form, with their likeness and that to the next document.

    The next document follows in descending doc_id (equal ids by text hash,
    null ids last); the first one follows the last.  Null texts are empty.

    Ids are cut into ranges at their quantiles.  The first document of each
    range is also sent to the range before it, so one shuffle brings all
    neighbours together.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = sorted(set(rows.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    bounds = np.array(cuts)

    @F.pandas_udf(IntegerType())
    def run_of(ids: pd.Series) -> pd.Series:
        run = len(bounds) - np.searchsorted(bounds, ids.to_numpy(dtype=float, na_value=-np.inf), side="right")
        return pd.Series(np.where(ids.isna(), len(bounds) + 1, run)).astype("int32")

    runs = rows.withColumn("tie", F.xxhash64("text")).withColumn("run", run_of("doc_id"))
    # One row of three numbers per range.
    heads = sorted((r.run, r.top.doc_id, r.top.tie) for r in runs.groupBy("run").agg(F.max(F.struct("doc_id", "tie")).alias("top")).collect())
    before = [(doc_id, tie, heads[i - 1][0]) for i, (_, doc_id, tie) in enumerate(heads)]
    guests = F.broadcast(spark.createDataFrame(before, "head_id long, head_tie long, host int"))
    joined = runs.join(guests, F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("tie") == F.col("head_tie")), "left")
    place = F.filter(F.array(F.struct(F.col("run").alias("run"), F.lit(False).alias("guest")),
                             F.struct(F.col("host").alias("run"), F.lit(True).alias("guest"))), lambda p: p["run"].isNotNull())
    placed = joined.select("doc_id", "tie", "text", F.explode(place).alias("p")).select("p.run", "p.guest", "doc_id", "tie", "text")
    ordered = placed.repartitionById(len(bounds) + 2, F.col("run")).sortWithinPartitions("run", "guest", F.col("doc_id").desc_nulls_last(), F.col("tie").desc())
    return ordered.select("run", "guest", "doc_id", "text").mapInArrow(
        _pairs, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited form and with the next document."""
    return compare_with_next(table(spark, data_dir, "documents"))
