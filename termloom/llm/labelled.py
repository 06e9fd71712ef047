"""Labelled training samples for the document classifiers.

A classifier is fitted on at most ``limit`` labelled documents, chosen by a
hash of their ids, so repeated runs train on the same rows and the sample
spreads over the whole table.  Scores never see labels, ids or metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.common import fold

#: Labelled documents a classifier is fitted on, at most.
TRAINING_DOCUMENTS = 6000


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``(text, label)`` of up to ``limit`` labelled documents outside the held-out fold.

    Rows of fold 0 are held out.  Null ids and null labels are skipped; an id
    labelled more than once counts as 1 only when all its labels do.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull() & (fold("doc_id") != 0))
        .groupBy(F.col("doc_id").alias("_id")).agg(F.min(target).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(limit)
    )
    # At most `limit` rows of two numbers, so every scan task can hold them.
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label")
