"""Personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Patterns with checks (digit counts, Luhn) find the plain forms.  A character
tagger (:mod:`termloom.llm.tagger`), trained on windows around such spans,
reads every whole text in overlapping windows and adds spans that the patterns
miss, such as a card number grouped with dots.  Where windows overlap,
each character's tag comes from the window that sees it with more context on
both sides; spans cut by a border are joined again.  An added span never
touches a pattern span, so pattern spans always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm import tagger
from termloom.llm.common import row_key, table, text_groups, utf8
from termloom.llm.tagger import CLASS, TAGS, Tagger

KINDS = TAGS[1:]
WINDOW, MARGIN = 512, 32
TRAINING_WINDOW = 128
#: Documents whose pattern spans the tagger is trained on, and windows of them, at most.
TRAINING_DOCUMENTS, TRAINING_WINDOWS = 2000, 6000
#: Bytes tagged at once: small enough for the processor's cache and one thread.
GROUP_BYTES = 1 << 18

_LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only: its later digits cannot match either.
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = bytes(set(range(256)) - set(b"0123456789"))

Span = tuple[str, int, int]


def _digits(found: bytes) -> bytes:
    return found.translate(None, _NOT_DIGIT)


def luhn(digits: bytes) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = (d - 48) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def pattern_spans(text: bytes) -> list[Span]:
    """Spans found by patterns, as byte ranges, by kind and then by start."""
    spans, last = [], 0
    for m in _DOMAIN.finditer(text):
        at = m.start()
        floor = max(last, text.rfind(b"@", last, at) + 1)
        start = floor + len(text[floor:at].rstrip(_LOCAL))
        if start < at:
            spans.append(("email", start, m.end()))
            last = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip(b"0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(b".")):
            spans.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m.group())) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def _plausible(kind: str, found: bytes) -> bool:
    """The least that a tagged range must hold to be reported as its kind."""
    digits = len(_digits(found))
    if kind == "email":
        return 0 < found.find(b"@") < len(found) - 1 and len(found) >= 6
    if kind == "ip":
        return found.count(b".") == 3 and 4 <= digits <= 12 and len(found) == digits + 3
    if kind == "card":
        return 16 <= digits <= 19 and luhn(_digits(found))
    return 8 <= digits <= 15


def tagged_spans(texts: list[bytes], model: Tagger) -> list[list[Span]]:
    """Spans that the tagger reads in each text, reconciled over its windows."""
    step = WINDOW - 2 * MARGIN
    owner, begin = [], []
    for i, text in enumerate(texts):
        starts = range(0, max(1, len(text) - 2 * MARGIN), step)
        owner.extend([i] * len(starts))
        begin.extend(starts)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.append(CLASS[np.frombuffer(b"".join(texts), dtype=np.uint8)], np.uint8(0))
    base = (np.cumsum(sizes) - sizes)[owner]
    at = np.array(begin)[None, :] + np.arange(WINDOW)[:, None]
    classes = data[np.where(at < sizes[owner], at + base, len(data) - 1)]
    hit, tags = model.decode(classes)
    spans: list[list[Span]] = [[] for _ in texts]
    for column, w in enumerate(hit):
        i, start, size = owner[w], begin[w], len(texts[owner[w]])
        low = 0 if start == 0 else MARGIN
        high = min(WINDOW - MARGIN if start + WINDOW < size else WINDOW, size - start)
        row = tags[low:high, column]
        cuts = np.flatnonzero(np.diff(row, prepend=0, append=0))
        for a, b in zip(cuts, cuts[1:]):
            if row[a]:
                kind, a, b = TAGS[row[a]], int(start + low + a), int(start + low + b)
                if spans[i] and spans[i][-1][0] == kind and spans[i][-1][2] == a:
                    a = spans[i].pop()[1]
                spans[i].append((kind, a, b))
    return spans


def personal_spans(texts: list[bytes], model: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans and all its spans, as byte ranges, by kind and start."""
    result = []
    for text, tagged in zip(texts, tagged_spans(texts, model)):
        base = pattern_spans(text)
        extra = []
        for kind, a, b in tagged:
            found = text[a:b]
            a, b = a + len(found) - len(found.lstrip(b" .-,;:(")), b - len(found) + len(found.rstrip(b" .-,;:()"))
            if a < b and _plausible(kind, text[a:b]) and all(b <= s or e <= a for _, s, e in base):
                extra.append((kind, a, b))
        result.append((base, sorted(base + extra, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return result


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One window around each pattern span and one from the text's middle, with a tag per byte."""
    for batch in batches:
        kept_text, kept_tags = [], []
        for text in utf8(batch.column(0)):
            tags = np.zeros(len(text), dtype=np.uint8)
            spans = pattern_spans(text)
            for kind, a, b in spans:
                tags[a:b] = TAGS.index(kind)
            for n, a in enumerate([s[1] for s in spans[:8]] + [len(text) // 2]):
                low = max(0, a - 20 - 17 * (n % 4))
                kept_text.append(text[low:low + TRAINING_WINDOW].ljust(TRAINING_WINDOW, b"\0"))
                kept_tags.append(tags[low:low + TRAINING_WINDOW].tobytes().ljust(TRAINING_WINDOW, b"\0"))
        yield pa.RecordBatch.from_arrays([pa.array(kept_text, pa.binary()), pa.array(kept_tags, pa.binary())], ["window", "tags"])


def train(docs: DataFrame) -> Tagger:
    """A tagger from the pattern spans of at most 2,000 documents that hold digits or an at sign, chosen by a hash."""
    keyed = docs.select(row_key().alias("key"), "text")
    chosen = keyed.where(F.col("text").rlike("@|[0-9]{4}")).select(F.col("key").alias("chosen")).distinct().orderBy("chosen").limit(TRAINING_DOCUMENTS)
    sample = keyed.join(F.broadcast(chosen), F.col("key") == F.col("chosen")).select("text")  # 2,000 numbers
    rows = sample.mapInArrow(_training_windows, "window binary, tags binary").distinct().orderBy(
        F.xxhash64("window"), "window", "tags").limit(TRAINING_WINDOWS).collect()
    if not rows:
        return Tagger.fresh()
    read = lambda name: np.frombuffer(b"".join(r[name] for r in rows), dtype=np.uint8).reshape(len(rows), -1).T
    return tagger.fit(CLASS[read("window")], read("tags"))


def find_personal_data(docs: DataFrame, model: Tagger) -> DataFrame:
    """Per row: ``doc_id``, how many spans of each kind the patterns found, their digest, and all spans.

    Spans read ``kind:start:end`` in code points, end exclusive, joined by
    commas by kind and then start.  Null texts count as empty.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(1))
            distinct = list(dict.fromkeys(texts))  # copies are read once
            found: dict[bytes, tuple] = {}
            for i, j in text_groups(distinct, GROUP_BYTES):
                for text, (base, spans) in zip(distinct[i:j], personal_spans(distinct[i:j], model)):
                    tail = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) == 0x80) if spans and not text.isascii() else None
                    point = (lambda k: k) if tail is None else (lambda k: k - int(tail[k - 1]) if k else 0)
                    line = lambda some: ",".join(f"{kind}:{point(a)}:{point(b)}" for kind, a, b in some)
                    found[text] = [sum(s[0] == kind for s in base) for kind in KINDS], sha256(line(base).encode()).hexdigest(), line(spans)
            counts, digests, joined = zip(*(found[t] for t in texts)) if texts else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))],
                 pa.array(digests, pa.string()), pa.array(joined, pa.string())],
                ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"])

    rows = docs.select("doc_id", "text")
    columns = ", ".join(f"n_{kind} long" for kind in KINDS)
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}, base_sha256 string, spans string")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = table(spark, data_dir, "documents")
    return find_personal_data(docs, train(docs))
