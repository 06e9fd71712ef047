"""Terms that are one typing error apart.

Two terms are one edit apart when one becomes the other by inserting,
deleting or replacing one character, or by swapping two neighbours.  In every
case they have a common remainder after leaving out one character of one or
of both.  Terms therefore meet in a join on the hashes of their remainders.
A remainder of n characters belongs to at most 37 (n + 1) terms, because terms
are made of 37 different characters, so no join key is ever hot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_VALUE = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)


@F.pandas_udf(ArrayType(LongType()))
def _remainders(terms: pd.Series) -> pd.Series:
    """Hash of each term without its i-th character, for every i, and of the whole term last."""
    longest = int(terms.str.len().max()) if len(terms) else 0
    powers = np.full(longest + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    out = []
    for term in terms:
        weighed = _VALUE[np.frombuffer(term.encode(), dtype=np.uint8)] * powers[:len(term)]
        upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighed)])
        out.append(np.append(upto[:-1] + (upto[-1] - upto[1:]) * _INVERSE, upto[-1]).view(np.int64))
    return pd.Series(out)


def suggestions(frequencies: DataFrame) -> DataFrame:
    """``(term, doc_freq, suggestion, suggestion_doc_freq)`` from ``(term, doc_freq)`` over ASCII terms.

    The suggestion is the term one edit away with the greatest, and a greater,
    document frequency; among equals the first in string order.
    """
    parts = frequencies.select("term", "doc_freq", F.posexplode(_remainders("term")).alias("at", "rest")).withColumn(
        "left_out", F.when(F.col("at") < F.length("term"), F.expr("substring(term, at + 1, 1)")))
    other = parts.select(F.col("term").alias("suggestion"), F.col("doc_freq").alias("suggestion_doc_freq"), F.col("at").alias("at2"),
                         "rest", F.col("left_out").alias("left_out2"))
    inserted = F.col("left_out").isNull() != F.col("left_out2").isNull()
    replaced = F.col("at") == F.col("at2")
    swapped = (F.abs(F.col("at") - F.col("at2")) == 1) & (F.col("left_out") == F.col("left_out2"))
    # Each term has as many remainders as characters, which size estimates miss: without the hint the whole vocabulary's would be broadcast.
    pairs = parts.join(other.hint("merge"), on="rest").where(
        (F.col("suggestion_doc_freq") > F.col("doc_freq")) & (F.col("term") != F.col("suggestion")) & (inserted | replaced | swapped))
    best = F.min(F.struct((-F.col("suggestion_doc_freq")).alias("n"), "suggestion"))
    return pairs.groupBy("term", "doc_freq").agg(best.alias("b")).select(
        "term", "doc_freq", F.col("b.suggestion").alias("suggestion"), (-F.col("b.n")).alias("suggestion_doc_freq"))
