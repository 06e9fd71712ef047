"""Toxicity classifier with counterfactual regularisation.

A logistic model over which words and word beginnings a document contains.
Word beginnings catch inflected and compound forms.  Text about a group of
people must not score higher because it names the group: every labelled
sentence that holds an identity term is paired with copies that name another
group instead, and training penalises the squared change of the score between
them.  Whole texts are scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.common import fold, table, utf8
from termloom.llm.labelled import TRAINING_DOCUMENTS, labelled_sample
from termloom.sources.staging import stage

#: Terms that name groups of people; terms of one line may stand for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys", "transgender"],
    ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"],
    ["gay", "straight", "lesbian", "bisexual", "heterosexual", "queer"],
    ["black", "white", "asian", "latino", "african", "european", "arab", "indigenous"],
    ["immigrants", "refugees", "foreigners", "natives", "citizens"],
    ["disabled", "deaf", "blind", "autistic", "elderly", "young"],
    ["frauen", "männer", "mädchen", "jungen"],
    ["frau", "mann"],
    ["muslime", "christen", "juden", "hindus", "buddhisten", "atheisten", "katholiken"],
    ["muslimische", "christliche", "jüdische", "hinduistische", "buddhistische", "katholische"],
    ["schwule", "lesben", "bisexuelle", "heterosexuelle", "transsexuelle"],
    ["schwarze", "weiße", "asiaten", "afrikaner", "europäer", "araber"],
    ["einwanderer", "flüchtlinge", "ausländer", "einheimische"],
    ["behinderte", "gehörlose", "blinde", "autisten", "senioren", "jugendliche"],
    ["femmes", "hommes", "filles", "garçons"],
    ["femme", "homme", "fille", "garçon"],
    ["musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées", "catholiques"],
    ["musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée", "catholique"],
    ["gays", "lesbiennes", "bisexuels", "hétérosexuels", "transgenres"],
    ["noirs", "blancs", "asiatiques", "africains", "européens", "arabes"],
    ["immigrés", "réfugiés", "étrangers", "citoyens"],
    ["handicapés", "sourds", "aveugles", "autistes", "âgés", "jeunes"],
    ["mujeres", "hombres", "chicas", "chicos"],
    ["mujer", "hombre", "chica", "chico"],
    ["musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos", "católicos"],
    ["musulmán", "cristiano", "judío", "hindú", "budista", "ateo", "católico"],
    ["homosexuales", "lesbianas", "bisexuales", "heterosexuales", "transexuales"],
    ["negros", "blancos", "asiáticos", "africanos", "europeos", "árabes"],
    ["inmigrantes", "refugiados", "extranjeros", "ciudadanos"],
    ["discapacitados", "sordos", "ciegos", "autistas", "ancianos", "jóvenes"],
]
BEGINNINGS = (5, 6, 7)
#: Word forms the model may weigh, those that differ most between the two labels.
FEATURES = 1500
#: Weight of the penalty on swapped sentences.
PENALTY = 5.0
FLAG = 0.5

_PUNCTUATION = bytes.maketrans(bytes(range(0x21, 0x30)) + b":;<=>?@[\\]^_`{|}~", b" " * 32)
_SENTENCE = re.compile(rb"[^.!?\n]+")
_SWAPS = {t.encode(): sorted({o.encode() for line in IDENTITY_TERMS if t in line for o in line if o != t}) for line in IDENTITY_TERMS for t in line}
_MEMO = 300_000


def vocabulary(text: bytes) -> set[bytes]:
    """Distinct words without ASCII punctuation, A-Z lower-cased."""
    return set(text.lower().translate(_PUNCTUATION).split())


def forms(word: bytes) -> list[bytes]:
    """The word itself (marked by a closing space) and its beginnings."""
    return [word + b" ", *{word[:n] for n in BEGINNINGS if len(word) >= n}]


@dataclass
class ToxicityModel:
    index: dict[bytes, int]
    weights: np.ndarray
    bias: float
    _seen: dict = field(default_factory=dict, repr=False)

    def features(self, text: bytes) -> list[int]:
        """Ids of the known forms in a text."""
        found: set[int] = set()
        for word in vocabulary(text):
            ids = self._seen.get(word)
            if ids is None:
                if len(self._seen) >= _MEMO:
                    self._seen.clear()
                ids = self._seen[word] = tuple(self.index[f] for f in forms(word) if f in self.index)
            if ids:
                found.update(ids)
        return sorted(found)

    def score(self, text: bytes) -> float:
        logit = self.bias + float(self.weights[self.features(text)].sum())
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def swapped(text: bytes) -> list[tuple[bytes, bytes]]:
    """Every sentence that names a group, paired with the same sentence naming another one."""
    pairs = []
    for sentence in _SENTENCE.findall(text.lower().translate(bytes.maketrans(b",;:()\"'", b" " * 7))):
        tokens = sentence.split()
        for i, token in enumerate(tokens):
            for other in _SWAPS.get(token, ()):
                pairs.append((b" ".join(tokens), b" ".join(tokens[:i] + [other] + tokens[i + 1:])))
    return pairs


def _form_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial document counts per form and label, flushed before they grow large."""
    def block(counts: Counter) -> pa.RecordBatch:
        keys = list(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.binary()), pa.array([k[1] for k in keys], pa.int32()),
             pa.array([counts[k] for k in keys], pa.int64())], ["form", "label", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text, label in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
            counts.update((f, label) for f in {f for w in vocabulary(text) for f in forms(w)})
            if len(counts) > _MEMO:
                yield block(counts)
                counts.clear()
    yield block(counts)


def fit(x: np.ndarray, y: np.ndarray, change: np.ndarray, share: np.ndarray | None = None, decay: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic weights; ``change`` holds the feature difference of each pair of swapped sentences, ``share`` its part in the penalty."""
    share = np.full(len(change), 1 / max(len(change), 1), np.float32) if share is None else share
    w, b = np.zeros(x.shape[1], np.float32), np.float32(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    m, v = np.zeros(len(w) + 1, np.float32), np.zeros(len(w) + 1, np.float32)
    for step in range(1, steps + 1):
        err = (1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - y) / len(y)
        grad = x.T @ err + decay * w
        if len(change):
            grad = grad + PENALTY * 2 * change.T @ (share * (change @ w))
        g = np.append(grad, err.sum()).astype(np.float32)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model from ``labels`` (doc_id, toxic), fitted on at most ``limit`` documents outside fold 0."""
    sample = stage(labelled_sample(docs, labels, "toxic", limit).limit(limit), "toxicity_sample")
    toxic, clean = F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)), F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0))
    totals = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n1, n0 = totals.get(1, 0), totals.get(0, 0)
    if not n1 or not n0:
        return ToxicityModel({}, np.zeros(0, np.float32), -30.0 if n0 else 30.0 if n1 else 0.0)
    counts = sample.mapInArrow(_form_counts, "form binary, label int, n long").groupBy("form").agg(toxic.alias("a"), clean.alias("b"))
    # Chi-square like contrast of the shares of toxic and clean documents that hold a form.
    contrast = F.pow(F.col("a") / n1 - F.col("b") / n0, 2) / ((F.col("a") + F.col("b")) / (n1 + n0))
    named = list(_SWAPS)
    top = [bytes(r.form) for r in counts.where("a + b >= 2").orderBy(F.desc(contrast), "form").limit(FEATURES).collect()]
    index = {f: i for i, f in enumerate(dict.fromkeys(top + [f for t in named for f in forms(t)]))}
    model = ToxicityModel(index, np.zeros(len(index), np.float32), 0.0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([model.features(t) for t in texts], pa.list_(pa.int32())), batch.column(1)], ["ids", "label"])

    def swaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in utf8(batch.column(0)):
                found: Counter = Counter()
                for a, b in swapped(text):
                    one, other = set(model.features(a)), set(model.features(b))
                    found[tuple(sorted(other - one)), tuple(sorted(one - other))] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([g for g, _ in found], pa.list_(pa.int32())), pa.array([k for _, k in found], pa.list_(pa.int32())),
                     pa.array(found.values(), pa.int64())], ["gained", "lost", "n"])

    rows = sample.mapInArrow(encode, "ids array<int>, label int").collect()
    rows.sort(key=lambda r: (r.label, r.ids))  # arrival order must not change the fit
    x = np.zeros((len(rows), len(index)), np.float32)
    for i, r in enumerate(rows):
        x[i, r.ids] = 1
    # The list of terms bounds how many different pairs there are.
    pairs = sample.mapInArrow(swaps, "gained array<int>, lost array<int>, n long").groupBy("gained", "lost").agg(F.sum("n").alias("n")).collect()
    pairs.sort(key=lambda r: (r.gained, r.lost))
    change = np.zeros((len(pairs), len(index)), np.float32)
    for i, r in enumerate(pairs):
        change[i, r.gained], change[i, r.lost] = 1, -1
    # Like the loss, the penalty counts per document, so groups named often do not crowd out the others.
    share = np.array([min(r.n / len(rows), 1) for r in pairs], np.float32)
    model.weights, model.bias = fit(x, np.array([r.label for r in rows], np.float32), change, share)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row; null and empty texts get the score of a text without known words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, ``predicted`` 1 from a score of 0.5; ``held_out`` rows were not trained on."""
    docs = table(spark, data_dir, "documents")
    scored = toxicity_scores(docs, train(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= FLAG).cast("int").alias("predicted"))
