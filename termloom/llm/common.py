"""Helpers shared by the corpus operators: table readers and word splitting.

Words are runs of characters other than the space and the control characters
tab to carriage return, after lower-casing A-Z.  ``bytes.lower().split()``
does exactly that on UTF-8 text, at C speed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def utf8(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 byte strings; null reads as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    return text.lower().split()


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hash of every word in order."""
    found = words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))


def fold(doc_id: str, folds: int = 5) -> F.Column:
    """crc32 of the id as text, modulo ``folds``: a stable split for held-out rows.  A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def row_key() -> F.Column:
    """One 64-bit key per (doc_id, text) row, defined for nulls too."""
    return F.xxhash64("doc_id", "text")


def text_groups(texts: list[bytes], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose texts hold about ``limit`` bytes: bounds the working memory of vector steps."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t) + 1
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
