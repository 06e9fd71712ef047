"""Excerpts of search results: the stretch of a document that shows most of the query's words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.postings import with_columns_once

EXCERPT = 30
# A stretch of text between separators, with the separators after it.
PIECE = r"[^ \t\n\r\f]+[ \t\n\r\f]*"


def with_excerpts(hits: DataFrame, length: int = EXCERPT) -> DataFrame:
    """Replace ``text`` and ``terms`` (the query's distinct words) by ``start, n_terms, snippet``.

    The excerpt is the run of ``length`` tokens with the most distinct query
    terms, the earliest among equals; a shorter document is shown whole.
    ``start`` is the place of its first token, and ``snippet`` the text as
    stored, from the piece of the first token to that of the last.  The
    earliest best run starts the document or ends with a query term, so only
    those runs are compared.  Texts without tokens give no row.
    """
    pieces = with_columns_once(hits, _pieces=F.regexp_extract_all("text", F.lit(PIECE), 0)).drop("text")
    token = lambda p, i: F.struct(F.regexp_replace(F.lower(p), "[^a-z0-9_]", "").alias("word"), i.alias("at"))
    found = with_columns_once(pieces, _found=F.filter(F.transform("_pieces", token), lambda t: t["word"] != "")).where(F.size("_found") > 0)
    split = with_columns_once(found, _words=F.col("_found.word"), _at=F.col("_found.at")).drop("_found")

    places = F.filter(F.sequence(F.lit(0), F.size("_words") - 1), lambda i: F.array_contains("terms", F.get("_words", i)))
    starts = F.array_distinct(F.concat(F.array(F.lit(0)), F.transform(places, lambda i: F.greatest(i - length + 1, F.lit(0)))))
    shown = lambda s: F.struct(F.size(F.array_intersect(F.slice("_words", s + 1, length), "terms")).alias("n_terms"), (-s).alias("back"))
    best = with_columns_once(split, _best=F.array_max(F.transform(starts, shown))).withColumn("_start", -F.col("_best.back"))

    first, last = F.get("_at", F.col("_start")), F.get("_at", F.least(F.col("_start") + length, F.size("_words")) - 1)
    snippet = F.regexp_replace(F.array_join(F.slice("_pieces", first + 1, last - first + 1), ""), r"[ \t\n\r\f]+\z", "")
    kept = [c for c in hits.columns if c not in ("text", "terms")]
    return best.select(*kept, F.col("_start").cast("bigint").alias("start"), F.col("_best.n_terms").cast("bigint").alias("n_terms"), snippet.alias("snippet"))
