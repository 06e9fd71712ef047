"""Wildcard search words, expanded through an index of character sequences.

Every term is stored under each run of up to three characters that it holds,
with a mark before its start and after its end.  A pattern such as
``inter*al`` gives runs that all its terms must hold; the rarest of them yields
the candidates, which are then compared with the whole pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3
#: Marks a term's ends; no term holds it.
EDGE = "$"


def _runs(text: Column, size: Column) -> Column:
    """All runs of so many characters; the text must not be shorter."""
    return F.transform(F.sequence(F.lit(1), F.length(text) - size + 1), lambda i: F.substring(text, i, size))


def term_grams(frequencies: DataFrame) -> DataFrame:
    """``(gram, term, doc_freq)`` from ``(term, doc_freq)``: the index to store."""
    marked = F.concat(F.lit(EDGE), "term", F.lit(EDGE))
    grams = F.array_distinct(F.flatten(F.array(*[_runs(marked, F.lit(size)) for size in range(1, GRAM + 1)])))
    return frequencies.select(F.explode(grams).alias("gram"), "term", "doc_freq")


def write_grams(frequencies: DataFrame, path: str) -> None:
    """Store the index in gram order, so that a search skips the row groups without its grams."""
    term_grams(frequencies).repartitionByRange("gram", "term").sortWithinPartitions("gram", "term").write.parquet(path)


def expand(index: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(pattern, term, doc_freq)``: the stored terms that each distinct ``pattern`` covers.

    An asterisk stands for any characters or none, everything else for itself.
    Only the terms of one run of characters are compared with a pattern; with
    fewer than three known characters in a row, these are many.
    """
    asked = patterns.select("pattern").where("pattern is not null").distinct()
    pieces = F.filter(F.split(F.concat(F.lit(EDGE), "pattern", F.lit(EDGE)), r"\*"), lambda p: p != "")
    runs = F.transform(pieces, lambda p: _runs(p, F.least(F.length(p), F.lit(GRAM))))
    needed = asked.select("pattern", F.explode(F.array_distinct(F.flatten(runs))).alias("gram"))
    sizes = index.join(needed.select("gram").distinct(), "gram", "left_semi").groupBy("gram").agg(F.count("*").alias("n"))
    # A gram that no term holds has no count and comes first: its pattern has no terms.
    rarest = needed.join(sizes, "gram", "left").groupBy("pattern").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram")).alias("g"))
    like = F.replace(F.replace("pattern", F.lit("_"), F.lit(r"\_")), F.lit("*"), F.lit("%"))
    found = index.join(rarest.select("pattern", F.col("g.gram").alias("gram"), like.alias("like")), "gram")
    return found.where("term like `like`").select("pattern", "term", "doc_freq")
