"""Word positions of documents, and proximity search over them once stored."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import split_tokens
from termloom.sources.staging import stage

NEAR = 5
# Bytes of text whose tokens are sorted at once.
_GROUP_BYTES = 4 << 20
# Documents whose words are put in order at once.
_GROUP_DOCUMENTS = 512
_POSITIONS = "term string, doc_id bigint, doc_len bigint, positions array<bigint>"


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // _GROUP_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            words, count = split_tokens(batch.column(1).slice(start, end - start))
            if not len(words):
                continue
            coded = words.dictionary_encode()
            doc = np.repeat(np.arange(len(count)), count)
            key = doc * len(coded.dictionary) + coded.indices.to_numpy()
            order = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.diff(key[order], prepend=-1))
            places = order - (np.cumsum(count) - count)[doc[order]]
            head = order[first]
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), pa.array(places))
            yield pa.RecordBatch.from_arrays(
                [words.take(pa.array(head)), batch.column(0).slice(start, end - start).take(pa.array(doc[head])), pa.array(count[doc[head]]), lists],
                ["term", "doc_id", "doc_len", "positions"])


def word_positions(docs: DataFrame) -> DataFrame:
    """``(term, doc_id, doc_len, positions)`` of ``(doc_id, text)``: where each term stands in the document's token list, from 0.

    A document's tokens are sorted once, so a long one costs little more than
    as many short ones; nothing is shuffled.
    """
    return docs.where(F.col("text").isNotNull()).select("doc_id", F.lower("text")).mapInArrow(_place, _POSITIONS)


def _neighbours(distance: int):
    """Every two different words that stand at most so far apart, from ``(doc_id, words)`` rows of whole documents."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _GROUP_DOCUMENTS):
                part = batch.slice(start, _GROUP_DOCUMENTS)
                words = part.column(1).flatten()
                code, places = words.field("code"), words.field("positions")
                count = pc.list_value_length(places).to_numpy(zero_copy_only=False)
                doc = np.repeat(np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column(1)).to_numpy(zero_copy_only=False)), count)
                code, at = np.repeat(code.to_numpy(), count), places.flatten().to_numpy()
                order = np.lexsort((at, doc))
                doc, code, at = doc[order], code[order], at[order]
                for step in range(1, len(at)):
                    apart = at[step:] - at[:-step]
                    close = (doc[step:] == doc[:-step]) & (apart <= distance)
                    if not close.any():
                        break
                    i = np.flatnonzero(close & (code[step:] != code[:-step]))
                    low, high = np.minimum(code[i], code[i + step]), np.maximum(code[i], code[i + step])
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(doc[i])), pa.array(low), pa.array(high), pa.array(apart[i].astype(np.int32))],
                                                     ["doc_id", "low", "high", "distance"])
    return find


def words_within(positions: DataFrame, pairs: DataFrame, distance: int = NEAR) -> DataFrame:
    """``(word_a, word_b, doc_id, distance)``: documents in which two words stand at most so far apart, in either order.

    ``positions`` is the stored table ``(term, doc_id, positions)``.  The words
    asked for are put back in order document by document, and only those that
    stand close together are looked up among the pairs.  The cost follows the
    length of the documents, however many pairs share a common word.
    """
    asked = pairs.select(F.explode(F.array("word_a", "word_b")).alias("term")).distinct()
    words = stage(asked.withColumn("code", F.monotonically_increasing_id()), "words")
    coded = pairs.join(words.toDF("word_a", "a"), "word_a").join(words.toDF("word_b", "b"), "word_b").select(
        "word_a", "word_b", F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    placed = positions.where("doc_id is not null").join(words, "term").groupBy("doc_id").agg(F.collect_list(F.struct("code", "positions")).alias("words"))
    close = placed.mapInArrow(_neighbours(distance), "doc_id bigint, low bigint, high bigint, distance int")
    return close.join(stage(coded, "coded_pairs"), ["low", "high"]).groupBy("word_a", "word_b", "doc_id").agg(F.min("distance").alias("distance"))
