"""Language-model scores: how likely each document's text is under a model of the corpus.

Two models learn from the training rows: a byte model (:mod:`termloom.llm.ppm`)
gives ``score``, and smoothed word frequencies give ``base_score``.

What both models count grows with the corpus and is never held in one place.
Texts are read in chunks.  A chunk lists its distinct grams and words with
their counts and sends them to buckets, grams by the end of their context.  A
bucket adds up what all chunks sent, works out how likely each gram is, and
answers every chunk, so a chunk learns only about what its own texts hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.common import fold, table, text_groups, utf8, word_hashes
from termloom.llm.ppm import SHORT, Places, add_up, bucket, context, log_probabilities, short_levels, shorter, text_grams
from termloom.sources.staging import stage

HELD_OUT = 1
GROUP_BYTES, CHUNK_BYTES = 1 << 20, 12 << 20
#: Of compression: what chunks and buckets send each other is most of what the job stores.
LEVEL = 6
#: Low bits of a 32-bit likelihood that buckets don't send: what is left is right to one part in 130,000.
ROUNDED = np.uint32(7)
#: Rows whose texts are copied out of a batch at once.
SLICE = 500
#: Distinct grams and words of all chunks that one bucket adds up, about.
BUCKET_ENTRIES = 1_000_000
#: The end of a text counts as a token; no word holds a line feed.
END_TOKEN = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
#: Kinds of rows, in the order in which a chunk's scores need them.
ANSWER, COUNTS, TEXTS, TOTALS = range(4)
_ROW = "chunk long, kind int, bucket int, size long, data array<binary>"
_TEXTS = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("text", pa.binary())])
_SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with their high bytes apart from their low ones."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.Codec("zstd", compression_level=LEVEL).compress(planes.tobytes(), asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8:], 8 * n, asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").reshape(n)


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch one at a time: packed lists are large, so no more than one is copied out of it at once."""
    return (tuple(column[i].as_py() for column in batch.columns) for i in range(batch.num_rows))


def _row(chunk: int, kind: int, place: int, size: int, data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk], pa.int64()), pa.array([kind], pa.int32()), pa.array([place], pa.int32()), pa.array([size], pa.int64()),
         pa.array([data], pa.list_(pa.binary()))], ["chunk", "kind", "bucket", "size", "data"])


class Tally:
    """Adds up counts by key.  Equal keys are joined whenever the new ones outnumber the distinct ones, so repeats take no memory."""

    def __init__(self):
        self.found, self.new, self.distinct = [], 0, 0

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.found.append((keys, n))
        self.new += len(keys)
        if self.new > self.distinct:
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(x) for x in zip(*self.found))
        self.found.clear()  # before the sort needs its own memory
        self.found.append(add_up(keys, n))
        self.new, self.distinct = 0, len(self.found[0][0])
        return self.found[0]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed texts, and for each chunk of them its distinct grams and words with their training counts."""
    chunk, size = TaskContext.get().partitionId() << 32, 0
    grams, tokens = Tally(), Tally()

    def close() -> pa.RecordBatch:
        lists = grams.total(), tokens.total()
        return _row(chunk, COUNTS, 0, sum(len(keys) for keys, _ in lists), [x for keys, n in lists for x in (pack_sorted(keys), pack(n))])

    for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
        ids, outs, texts = batch.column(0), batch.column(1), utf8(batch.column(2))
        known = ~np.array(outs.to_pylist(), dtype=bool)
        for i, j in text_groups(texts, GROUP_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, _TEXTS, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=LEVEL))) as out:
                out.write_batch(pa.RecordBatch.from_arrays([ids[i:j], outs[i:j], pa.array(texts[i:j], pa.binary())], schema=_TEXTS))
            yield _row(chunk, TEXTS, 0, j - i, [sink.getvalue().to_pybytes()])
            keys, first = text_grams(texts[i:j])
            keys = keys << np.uint64(1) | np.repeat(known[i:j], np.diff(first, append=len(keys))).astype(np.uint64)
            keys.sort()
            at = np.flatnonzero(np.diff(keys >> np.uint64(1), prepend=~np.uint64(0)))
            grams.add(keys[at] >> np.uint64(1), np.add.reduceat((keys & np.uint64(1)).astype(np.int64), at))
            hashes = [np.append(word_hashes(t), END_TOKEN) for t in texts[i:j]]
            tokens.add(np.concatenate(hashes), np.repeat(known[i:j], [len(h) for h in hashes]).astype(np.int64))
            size += sum(map(len, texts[i:j]))
            if size >= CHUNK_BYTES:
                yield close()
                grams, tokens = Tally(), Tally()
                chunk, size = chunk + 1, 0
    if grams.found:
        yield close()


def _short_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of all grams with a short context."""
    counts = Tally()
    for batch in batches:
        for data, in _rows(batch):
            keys, n = unpack_sorted(data[0]), unpack(data[1]).astype(np.int64)
            counts.add(*add_up(shorter(keys[n > 0], SHORT), n[n > 0]))
    if counts.found:
        keys, n = counts.total()
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], ["gram", "n"])


def _split(packed: list[bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, their order by bucket and the bounds of the buckets: for the grams, then for the words."""
    for data, of in zip(packed, (lambda grams: context(grams, SHORT + 1), lambda words: words)):
        keys = unpack_sorted(data)
        place = bucket(of(keys), buckets)
        order = np.argsort(place, kind="stable")
        yield keys, order, np.searchsorted(place[order], np.arange(buckets + 1))


def language_model_scores(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    Rows of fold 1 are held out; all others train both models.  Null texts are
    empty: one token, the end.  ``n_known`` counts tokens seen in training.
    Without training rows every byte is equally likely.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (fold("doc_id") == HELD_OUT).alias("held_out"), "text")
    read = stage(rows.mapInArrow(_read, _ROW), "chunks")
    counted = read.where(F.col("kind") == COUNTS)
    buckets = (counted.agg(F.sum("size")).first()[0] or 0) // BUCKET_ENTRIES + 1
    pairs = counted.select("data").mapInArrow(_short_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    short = short_levels(pairs["gram"].to_numpy().astype(np.uint64), pairs["n"].to_numpy())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in _rows(batch):
                parts = [(keys[order], unpack(n)[order], cuts) for (keys, order, cuts), n in zip(_split(data[::2], buckets), data[1::2])]
                # Only buckets that get something, so there are never more rows than grams and words.
                for b in np.flatnonzero(sum(np.diff(cuts) for _, _, cuts in parts)).tolist():
                    yield _row(chunk, COUNTS, b, 0, [x for keys, n, cuts in parts for x in (pack_sorted(keys[cuts[b]:cuts[b + 1]]), pack(n[cuts[b]:cuts[b + 1]]))])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []

        def close(place: int) -> Iterator[pa.RecordBatch]:
            grams, tokens = Tally(), Tally()
            for _, data in held:
                for counts, k in ((grams, 0), (tokens, 2)):
                    counts.add(unpack_sorted(data[k]), unpack(data[k + 1]).astype(np.int64))
            (keys, n), (distinct, sums) = grams.total(), tokens.total()
            likely = log_probabilities(keys, n, short).astype(np.float32).view(np.uint32)
            likely = (likely + (np.uint32(1) << ROUNDED >> np.uint32(1))) >> ROUNDED
            yield _row(-1 - place, TOTALS, place, 0, [pack(np.array([sums.sum(), (sums > 0).sum()]))])
            for chunk, data in held:
                yield _row(chunk, ANSWER, place, 0, [pack(likely[np.searchsorted(keys, unpack_sorted(data[0]))]),
                                                     pack(sums[np.searchsorted(distinct, unpack_sorted(data[2]))])])

        last = None
        for batch in batches:
            for chunk, place, data in _rows(batch):
                if place != last and held:
                    yield from close(last)
                    held.clear()
                last = place
                held.append((chunk, data))
        if held:
            yield from close(last)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers: list = []
        for batch in batches:
            for _, kind, _, _, data in _rows(batch):
                if kind == ANSWER:
                    answers.append(data)
                elif kind == COUNTS:
                    (grams, by_gram, _), (words, by_word, _) = _split(data, buckets)
                    likely, seen = np.empty(len(by_gram)), np.empty(len(by_word), dtype=np.int64)
                    likely[by_gram] = np.concatenate([(unpack(a[0]).astype(np.uint32) << ROUNDED).view(np.float32) for a in answers])
                    seen[by_word] = np.concatenate([unpack(a[1]) for a in answers])
                    answers.clear()
                    grams, words = Places(grams), Places(words)
                    logs = np.log10(seen + 0.5)
                elif kind == TEXTS:
                    held = pa.ipc.open_stream(data[0]).read_next_batch()
                    texts = held.column(2).to_pylist()
                    keys, first = text_grams(texts)
                    tokens = [words.find(np.append(word_hashes(t), END_TOKEN)) for t in texts]
                    yield pa.RecordBatch.from_arrays(
                        [held.column(0), held.column(1), pa.array(map(len, tokens), pa.int64()), pa.array([int((seen[t] > 0).sum()) for t in tokens], pa.int64()),
                         pa.nulls(len(texts), pa.int64()), pa.array([logs[t].sum() for t in tokens], pa.float64()),
                         pa.array(np.add.reduceat(likely[grams.find(keys)], first))], schema=_SCORES)
                else:
                    total, distinct = unpack(data[0]).tolist()
                    yield pa.RecordBatch.from_pylist([{"n_known": distinct, "train_tokens": total}], schema=_SCORES)

    sent = read.where(F.col("kind") == COUNTS).select("chunk", "data").mapInArrow(send, _ROW)
    answered = sent.select("chunk", "bucket", "data").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(answer, _ROW)
    # To read its answers, a chunk needs its grams and words, but no longer their counts.
    asked = read.withColumn("data", F.when(F.col("kind") == COUNTS, F.array(F.get("data", F.lit(0)), F.get("data", F.lit(2)))).otherwise(F.col("data")))
    scored = stage(asked.unionByName(answered).repartition("chunk").sortWithinPartitions("chunk", "kind", "bucket").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "scores")
    # Rows without n_tokens hold the word totals of a bucket.
    total, distinct = scored.where("n_tokens is null").agg(F.coalesce(F.sum("train_tokens"), F.lit(0)), F.coalesce(F.sum("n_known"), F.lit(0))).first()
    mass = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.where("n_tokens is not null").withColumns(
        {"train_tokens": F.lit(total).cast("long"), "base_score": F.col("base_score") - F.col("n_tokens") * mass})


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return language_model_scores(table(spark, data_dir, "documents"))
