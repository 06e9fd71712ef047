"""Benchmark decontamination: find training passages that hold test items.

The test items are indexed by word with BM25 impacts, divided by the item's own
total, so a passage that holds every word of an item scores 1.  Each document
is read in passages that overlap by half and are long enough to hold an item
whole.  Items are indexed by length, up to 32 words, up to 64 and so on, and each
length has passages of its own, so question and answer must stand as close
together as the item has them, whatever other items there are.  Every passage queries the index and gets all items above a threshold,
by block-max WAND: items are grouped in blocks, and a block is opened only when
the best impacts of the passage's words in it could reach the threshold.
Retrieved items are then verified: 75% of the 5-word shingles of the question
and 75% of the words of the answer (the item's last sentence) must be there.

Word statistics cover all items.  The index is split so that each part stays
below a fixed number of postings, and every part is matched with all documents;
a benchmark of any size is searched without holding it in one place.  Parts are
built in tasks; the driver passes on one finished part at a time.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.common import table, utf8
from termloom.sources.staging import stage

K1, B = 1.2, 0.75
THRESHOLD, OVERLAP = 0.7, 0.75
SHINGLE = 5
#: Postings in one part of the index, and table cells of block maxima, at most.
PART_POSTINGS, BOUND_CELLS = 400_000, 4_000_000
BLOCK = 4
LEAST_PASSAGE = 32

_PUNCTUATION = bytes.maketrans(bytes(range(0x21, 0x30)) + b":;<=>?@[\\]^_`{|}~", b" " * 32)
_SENTENCE_END = re.compile(rb"[.?!]\s+|\n")


def shingles(tokens: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(tokens[i:i + SHINGLE]) for i in range(max(1, len(tokens) - SHINGLE + 1))} if tokens else set()


def terms(text: bytes) -> list[bytes]:
    """Words without ASCII punctuation, A-Z lower-cased."""
    return text.lower().translate(_PUNCTUATION).split()


def question_and_answer(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """Terms of the question and of the answer, which is the last sentence; of a single sentence, its last quarter."""
    ends = [m.end() for m in _SENTENCE_END.finditer(text)]
    for end in reversed(ends):
        if terms(text[end:]) and terms(text[:end]):
            return terms(text[:end]), terms(text[end:])
    tokens = terms(text)
    cut = len(tokens) - max(1, len(tokens) // 4)
    return tokens[:cut] or tokens, tokens[cut:]


class BlockMaxIndex:
    """Inverted index of ``(item_id, text, {word: impact})`` items of up to ``stride`` words with the highest impact per word and block."""

    def __init__(self, items: list[tuple[int, bytes, dict[bytes, float]]], stride: int = LEAST_PASSAGE):
        self.stride = stride
        self.items = sorted(items, key=lambda x: x[:2])
        self.terms = {w: i for i, w in enumerate(sorted({w for _, _, impacts in items for w in impacts}))}
        self.block = max(BLOCK, -(-len(items) * len(self.terms) // BOUND_CELLS))
        postings = defaultdict(list)
        for i, (_, _, impacts) in enumerate(self.items):
            for word, impact in impacts.items():
                postings[self.terms[word]].append((i, impact))
        self.postings = [postings[t] for t in range(len(self.terms))]
        self.bounds = np.zeros((len(self.terms), -(-len(items) // self.block)), np.float32)
        for t, found in enumerate(self.postings):
            for i, impact in found:
                self.bounds[t, i // self.block] = max(self.bounds[t, i // self.block], impact)
        self.best = self.bounds.max(axis=1) if items else np.zeros(0)

    def search(self, wanted: list[int], threshold: float = THRESHOLD) -> list[tuple[int, float]]:
        """All items whose impacts over the distinct terms ``wanted`` sum to the threshold or more."""
        threshold -= 1e-6
        cursors = [[self.postings[t][0][0], 0, t] for t in wanted]
        found = []
        while cursors:
            cursors.sort()
            reach, pivot = 0.0, None
            for item, _, t in cursors:
                reach += self.best[t]
                if reach >= threshold:
                    pivot = item
                    break
            if pivot is None:
                break
            upto = [c for c in cursors if c[0] <= pivot]
            block = pivot // self.block
            if sum(float(self.bounds[c[2], block]) for c in upto) >= threshold:
                if upto[0][0] == pivot:
                    score = sum(self.postings[t][at][1] for _, at, t in upto)
                    if score >= threshold:
                        found.append((pivot, score))
                    goal = pivot + 1
                else:
                    goal = pivot
            else:  # nothing in this block can reach the threshold without a word that comes later
                later = [c[0] for c in cursors if c[0] > pivot]
                goal = min([(block + 1) * self.block, *later[:1]])
            for c in upto:
                items = self.postings[c[2]]
                while c[1] < len(items) and items[c[1]][0] < goal:
                    c[1] += 1
                c[0] = items[c[1]][0] if c[1] < len(items) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def leaks(self, tokens: list[bytes]) -> dict[int, tuple[float, float, float]]:
        """Verified items in a text's terms: best score, question overlap and answer overlap by item position."""
        ids = np.fromiter(map(self.terms.get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
        at = np.flatnonzero(ids >= 0)
        found: dict[int, tuple[float, float, float]] = {}
        if not len(at):
            return found
        pairs = np.unique(at // self.stride * len(self.terms) + ids[at])
        part, term = np.divmod(pairs, len(self.terms))
        heads = np.flatnonzero(np.diff(part, prepend=-1))
        bounds = np.zeros((int(part[-1]) + 2, self.bounds.shape[1]), np.float32)
        bounds[part[heads]] = np.add.reduceat(self.bounds[term], heads)
        reach = bounds[:-1] + bounds[1:]
        for p in np.flatnonzero(reach.max(axis=1) >= THRESHOLD - 1e-4):
            span = slice(p * self.stride, (p + 2) * self.stride)
            inside = None
            for item, score in self.search(np.unique(ids[span][ids[span] >= 0]).tolist()):
                if inside is None:
                    here = tokens[span]
                    inside, runs = set(here), {n: {tuple(here[i:i + n]) for i in range(len(here) - n + 1)} for n in range(1, SHINGLE + 1)}
                question, answer = question_and_answer(self.items[item][1])
                asked = shingles(question)
                q = sum(s in runs[len(s)] for s in asked) / len(asked)
                a = sum(w in inside for w in set(answer)) / len(set(answer))
                if q >= OVERLAP and a >= OVERLAP:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, q, a))
        return found


class IndexPart:
    """Items indexed by length: each index reads documents in passages that suit its items."""

    def __init__(self, items: list[tuple[int, bytes, dict[bytes, float]]]):
        lengths = defaultdict(list)
        for item in items:
            lengths[1 << (max(LEAST_PASSAGE, len(terms(item[1]))) - 1).bit_length()].append(item)
        self.indexes = [BlockMaxIndex(found, length) for length, found in sorted(lengths.items())]

    def leaks(self, text: bytes) -> list[tuple[int, float, float, float]]:
        """``(item_id, score, question overlap, answer overlap)`` of every item that the text holds."""
        tokens = terms(text)
        return [(index.items[i][0], *values) for index in self.indexes for i, values in index.leaks(tokens).items()]


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(part, item_id, text, impacts)`` sorted by part: yields each part's finished index."""
    def packed(items: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(IndexPart(items))], pa.binary())], ["index"])

    current, held = None, []
    for batch in batches:
        for part, item_id, text, impacts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)), batch.column(3).to_pylist()):
            if held and part != current:
                yield packed(held)
                held = []
            current, total = part, sum(w["impact"] for w in impacts)
            held.append((-1 if item_id is None else item_id, text, {w["word"]: w["impact"] / total for w in impacts}))
    if held:
        yield packed(held)


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(key, word, n, sum(counts.values())) for key, counts in
                zip(batch.column(0).to_pylist(), (Counter(terms(t)) for t in utf8(batch.column(1)))) for word, n in counts.items()]
        columns = list(zip(*rows)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
                                         ["key", "word", "tf", "size"])


def index_parts(items: DataFrame) -> Iterator[IndexPart]:
    """The index of ``items`` (item_id, text) in parts of bounded size.  Items without words are left out; repeated rows count once."""
    rows = stage(items.select(F.xxhash64("item_id", "text").alias("key"), "item_id", "text").dropDuplicates(["key"]), "items")
    postings = stage(rows.select("key", "text").mapInArrow(_postings, "key long, word binary, tf long, size long"), "postings")
    n, mean = postings.groupBy("key").agg(F.first("size").alias("size")).agg(F.count("*"), F.avg("size")).first()
    if not n:
        return
    holders = postings.groupBy("word").agg(F.count("*").alias("df"))
    rarity = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    impact = rarity * F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("size") / mean))
    weighed = stage(postings.join(holders, on="word").select("key", "word", impact.alias("impact")), "impacts")
    parts = max(1, -(-weighed.count() // (PART_POSTINGS // 2)))
    while parts < n and weighed.groupBy(F.pmod("key", F.lit(parts))).count().agg(F.max("count")).first()[0] > PART_POSTINGS:
        parts *= 2
    words = weighed.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("word", "impact"))).alias("impacts"))  # one item's words
    dealt = rows.join(words, on="key").select(F.pmod("key", F.lit(parts)).alias("part"), "item_id", "text", "impacts")
    built = stage(dealt.repartition("part").sortWithinPartitions("part").mapInArrow(_build, "index binary"), "index")
    for r in built.toLocalIterator():
        yield pickle.loads(r["index"])


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` for every document and test item that it holds.

    Null and empty texts hold none.  An item without an id is reported as -1.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    result = spark.createDataFrame([], schema)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for part in index_parts(items):
        shared = spark.sparkContext.broadcast(part)  # at most PART_POSTINGS postings

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                hits = [(doc_id, *leak) for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))) for leak in index.leaks(text)]
                columns = list(zip(*hits)) or [[]] * 5
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        result = result.unionByName(rows.mapInArrow(find, schema))
    return result


def decontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with all their columns."""
    spark = docs.sparkSession
    for part in index_parts(items):
        shared = spark.sparkContext.broadcast(part)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = pa.array([not shared.value.leaks(t) for t in utf8(batch.column(1))], pa.bool_())
                yield pa.RecordBatch.from_arrays([batch.column(0).filter(clean)], ["row"])

        rows = docs.select(F.struct("*").alias("row"), "text")
        docs = rows.mapInArrow(keep, rows.select("row").schema).select("row.*")
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items of the benchmark table found in the documents."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
