"""Spelling variants: groups words that differ by one letter under their most common form.

Near words are found over a reduced alphabet.  Every letter becomes one of a
few symbols, so two words one edit apart have reduced words at most one edit
apart.  Each word generates the whole one-edit neighbourhood of its reduced
word; joined with the reduced vocabulary, this gives all candidates, which are
then compared letter by letter.  Reduced words travel as 64-bit rolling hashes,
so a neighbour of a very long word is as small as any other.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.common import table, utf8
from termloom.sources.staging import stage

MIN_LETTERS, MIN_COUNT = 6, 5
#: A form must be this many times as common as the word it replaces.
FORM_RATIO = 5
#: One in so many of a document's words loses a letter before counting, which makes up misspellings to find.
DROP_ONE_IN = 199
#: Symbols of the reduced alphabet: fewer give smaller neighbourhoods, more give fewer candidates to compare.
SYMBOLS = 8
#: Distinct words that a task counts before it hands them on, and neighbours that it generates at once.
HELD_WORDS, HELD_NEIGHBOURS = 500_000, 1 << 20
#: Letters of the longest word that goes along with each of its neighbours.
MAX_CARRIED = 64

_LETTERS = re.compile("[A-Za-zÀ-ÿ]{%d,}" % MIN_LETTERS)
_SYMBOL = np.array([1 + crc32(bytes([code])) % SYMBOLS for code in range(256)], dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))


def document_words(doc_id: int | None, text: bytes) -> Iterator[tuple[str, int]]:
    """Words of a text with their counts: runs of letters, lower-cased in A-Z only, some without one letter.

    A null id counts as empty text.
    """
    start = crc32(b"%s:" % (b"" if doc_id is None else str(doc_id).encode()))
    for word, n in Counter(map(itemgetter(0), _LETTERS.finditer(text.lower().decode()))).items():
        mark = crc32(word.encode(), start)
        if mark % DROP_ONE_IN == 0:
            at = mark % len(word)
            word = word[:at] + word[at + 1:]
        if len(word) >= MIN_LETTERS:
            yield word, n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()

    def close() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        held.clear()
        return batch

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            for word, n in document_words(doc_id, text):
                held[word] += n
            if len(held) >= HELD_WORDS:
                yield close()
    yield close()


def vocabulary(docs: DataFrame) -> DataFrame:
    """``(word, n)``: words of at least six letters found at least five times."""
    counted = docs.select("doc_id", "text").mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, _BASE, dtype=np.uint64)), dtype=np.uint64)


def reduced(words: list[str]) -> np.ndarray:
    """Symbols of words of equal length, one row each."""
    return _SYMBOL[np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)].reshape(len(words), -1)


def reduced_hash(symbols: np.ndarray) -> np.ndarray:
    return (symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


def neighbourhood(symbols: np.ndarray) -> np.ndarray:
    """Hashes of each row itself and of all rows one symbol apart: replaced, deleted or inserted.  A row's hashes are sorted."""
    n, length = symbols.shape
    power, base = _powers(length), np.uint64(_BASE)
    upto = np.zeros((n, length + 1), dtype=np.uint64)
    np.cumsum(symbols * power[:-1], axis=1, out=upto[:, 1:])
    after = upto[:, -1:] - upto
    found = [upto[:, :-1] + after[:, 1:] * _BACK]
    for symbol in range(1, SYMBOLS + 1):
        placed = np.uint64(symbol) * power
        found += [upto[:, :-1] + placed[:-1] + after[:, 1:], upto + placed + after * base]
    return np.sort(np.concatenate(found, axis=1), axis=1)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Symbols and labels of words of equal length, few enough that their neighbourhoods fit in memory together."""
    for batch in batches:
        groups: dict[int, list[int]] = {}
        words = batch.column(0).to_pylist()
        for i, word in enumerate(words):
            groups.setdefault(len(word), []).append(i)
        for length, places in groups.items():
            step = max(1, HELD_NEIGHBOURS // (2 * SYMBOLS * (length + 1)))
            for i in range(0, len(places), step):
                some = places[i:i + step]
                yield reduced([words[j] for j in some]), batch.column(1).take(pa.array(some))


def _rows(keys: np.ndarray, labels: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), labels], ["key", "label"])


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for symbols, labels in _by_length(batches):
        yield _rows(reduced_hash(symbols), labels)


def _generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for symbols, labels in _by_length(batches):
        keys = neighbourhood(symbols)
        new = np.ones(keys.shape, dtype=bool)
        new[:, 1:] = keys[:, 1:] != keys[:, :-1]
        yield _rows(keys[new], labels.take(pa.array(np.nonzero(new)[0])))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``: every ordered pair of words exactly one inserted, deleted or replaced letter apart.

    The neighbours of a long word carry its digest in place of the word, or
    their size would grow with the square of its length.
    """
    schema = "key long, label string"
    known = words.select("word", "word").mapInArrow(_reduce, schema).withColumnRenamed("label", "near")
    short = F.length("word") <= MAX_CARRIED
    carried = words.where(short).select("word", "word").mapInArrow(_generate, schema).join(known, "key")
    digests = words.where(~short).select("word", F.sha2("word", 256).alias("label"))
    looked_up = digests.mapInArrow(_generate, schema).join(known, "key").join(digests, "label")
    return carried.select(F.col("label").alias("word"), "near").unionByName(looked_up.select("word", "near")).where(
        "word != near and levenshtein(word, near, 1) = 1")


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``(word, root)`` for words with a form.  Counts grow by the ratio from step to step, which bounds the steps; each round doubles them."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    steps = math.log(max(most / MIN_COUNT, 1), FORM_RATIO)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the vocabulary.

    ``form`` is the most common near word, the first in code point order among
    equals, if it is at least five times as common as the word; else null.
    ``root`` is where following the forms ends.  Null and empty texts have no
    words; repeated rows count again; an empty table gives no rows.
    """
    words = stage(vocabulary(docs), "vocabulary")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(words).join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    common = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    formed = stage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")), "forms")
    most = formed.agg(F.max("form_n")).first()[0] or 0
    roots = _roots(formed.where("form is not null"), most)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(table(spark, data_dir, "documents"))
