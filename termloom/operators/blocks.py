"""Posting lists as compact binary blocks with a skip table.

A term's postings are cut into blocks of 128.  A block stores gap, tf and
document length of each posting as variable-byte numbers: seven bits to a byte,
the lowest first, the top bit set in all but a number's last byte.  Beside it
stand its first and last document id, so a lookup opens only the blocks that
can hold what it asks for, and each block can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.lists import DEFAULT_BLOCK_SIZE
from termloom.operators.ordered import exclusive_running_sum

BLOCK_POSTINGS = 128
_BLOCKS = "term string, block bigint, n_postings bigint, first_doc_id bigint, last_doc_id bigint, data binary"
_POSTINGS = "term string, doc_id bigint, tf bigint, doc_len bigint"


def encode_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variable-byte codes of 64-bit numbers, and where each one starts; the last start is the total length."""
    values = numbers.astype(np.int64).view(np.uint64)
    size = np.ones(len(values), dtype=np.int64)
    for k in range(1, 10):
        size += values >= np.uint64(1 << 7 * k)
    starts = np.append(0, np.cumsum(size))
    out = np.empty(starts[-1], dtype=np.uint8)
    for k in range(10):
        has = size > k
        part = (values[has] >> np.uint64(7 * k)).astype(np.uint8) & 127
        out[starts[:-1][has] + k] = part | np.where(size[has] > k + 1, 128, 0).astype(np.uint8)
    return out, starts


def decode_numbers(data: bytes | np.ndarray) -> np.ndarray:
    codes = np.frombuffer(data, dtype=np.uint8)
    first = np.flatnonzero(np.append(True, codes[:-1] < 128)[:len(codes)])
    place = np.arange(len(codes)) - np.repeat(first, np.diff(first, append=len(codes)))
    parts = (codes & 127).astype(np.uint64) << (7 * place).astype(np.uint64)
    return np.add.reduceat(parts, first).view(np.int64) if len(codes) else np.zeros(0, np.int64)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, tf, length = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3, 4))
        n = pa.compute.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(n) - n
        gaps = np.diff(ids, prepend=0)
        gaps[first] = ids[first]
        codes, starts = encode_numbers(np.stack([gaps, tf, length], axis=1).ravel())
        offsets = starts[np.append(first, len(ids)) * 3].astype(np.int32)
        data = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(codes)])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n), pa.array(ids[first]), pa.array(ids[first + n - 1]), data],
                                         ["term", "block", "n_postings", "first_doc_id", "last_doc_id", "data"])


def compressed_blocks(postings: DataFrame, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """``(term, block, n_postings, first_doc_id, last_doc_id, data)`` from staged ``(term, doc_id, tf, doc_len)``.

    A posting's number in its list comes from counts of doc_id ranges, so a
    term in every document is numbered by many tasks.
    """
    numbered = exclusive_running_sum(postings.withColumn("one", F.lit(1)), ["term"], "doc_id", "one", "nth", DEFAULT_BLOCK_SIZE)
    grouped = numbered.groupBy("term", F.expr(f"nth div {int(block_postings)}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "tf", "doc_len"))).alias("p"))
    return grouped.select("term", "block", "p.doc_id", "p.tf", "p.doc_len").mapInArrow(_encode, _BLOCKS)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for term, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            gap, tf, length = decode_numbers(data).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array([term] * len(gap), pa.string()), *(pa.array(np.ascontiguousarray(x)) for x in (np.cumsum(gap), tf, length))],
                                             ["term", "doc_id", "tf", "doc_len"])


def decompressed(blocks: DataFrame) -> DataFrame:
    """The postings of compressed blocks."""
    return blocks.select("term", "data").mapInArrow(_decode, _POSTINGS)


def write_blocks(blocks: DataFrame, path: str) -> None:
    """Store blocks in term order, so that the statistics of each row group tell which terms it can hold."""
    blocks.repartitionByRange("term", "block").sortWithinPartitions("term", "block").write.parquet(path)


def blocks_between(blocks: DataFrame, term: str, first_doc_id: int, last_doc_id: int) -> DataFrame:
    """The blocks of a term that overlap a range of document ids, both ends included; the filters reach the scan."""
    return blocks.where((F.col("term") == term) & (F.col("first_doc_id") <= last_doc_id) & (F.col("last_doc_id") >= first_doc_id))


def postings_between(blocks: DataFrame, term: str, first_doc_id: int, last_doc_id: int) -> DataFrame:
    """A term's postings in a range of document ids."""
    return decompressed(blocks_between(blocks, term, first_doc_id, last_doc_id)).where(F.col("doc_id").between(first_doc_id, last_doc_id))
