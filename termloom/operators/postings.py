"""Documents to postings.

A posting is one ``(term, doc_id, tf, doc_len)`` row per document and distinct
term.  Term frequencies are counted **inside each row**: the token array is
sorted, the positions where the token changes mark runs, and each run's length
is its tf.  No shuffle is needed, the same code runs on a stream, and two
records that carry the same doc_id stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import tokens as tokens_expr


def with_columns_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add computed columns that later filters cannot copy.

    Catalyst pushes a filter on a computed column below the projection that
    computes it, substituting the expression, so a costly expression (the
    tokenizer) would run twice: once in the filter, once in the projection.
    Generated columns are a barrier to that rewrite, so the columns come out
    of a one-row ``inline_outer`` and are computed exactly once.
    """
    keep = [c for c in df.columns if c not in exprs]
    row = F.array(F.struct(*[e.alias(name) for name, e in exprs.items()]))
    return df.select(*keep, F.inline_outer(row))


def with_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``tokens`` and ``doc_len`` and drop the text."""
    return (
        with_columns_once(docs, tokens=tokens_expr(text))
        .withColumn("doc_len", F.size("tokens").cast("bigint"))
        .drop(text)
    )


def run_starts(sorted_tokens: str) -> Column:
    """Positions (0-based) where a new token starts in a sorted token array."""
    s = F.col(sorted_tokens)
    n = F.size(s)
    return F.filter(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: (i < n) & ((i == 0) | (F.get(s, i) != F.get(s, i - 1))),
    )


def term_counts(sorted_tokens: str, starts: str) -> Column:
    """``array<struct<term, tf>>`` from materialized sorted tokens and their run starts."""
    s = F.col(sorted_tokens)
    st = F.col(starts)
    n = F.size(s)
    return F.transform(
        st,
        lambda i, k: F.struct(
            F.get(s, i).alias("term"),
            (F.coalesce(F.get(st, k + 1), n) - i).cast("bigint").alias("tf"),
        ),
    )


def with_term_counts(tokenized: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Add ``counts: array<struct<term, tf>>``, the document's distinct terms in order."""
    return (
        tokenized.withColumn("_sorted", F.sort_array(tokens))
        .withColumn("_starts", run_starts("_sorted"))
        .withColumn("counts", term_counts("_sorted", "_starts"))
        .drop("_sorted", "_starts")
    )


def postings_from_tokens(tokenized: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(term, doc_id, tf, doc_len, *keep)`` from ``(doc_id, tokens, doc_len, ...)``.

    ``inline_outer`` then a null filter keeps a single copy of the tokenizer in
    the optimized plan; a plain generator would make Catalyst infer a
    non-empty filter that repeats the whole expression.
    """
    counted = with_term_counts(tokenized)
    return (
        counted.select(*keep, "doc_id", "doc_len", F.inline_outer("counts"))
        .where(F.col("term").isNotNull())
        .select("term", "doc_id", "tf", "doc_len", *keep)
    )


def term_frequencies(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Postings of ``(doc_id, text, ...)`` documents; rows with null text give none."""
    return postings_from_tokens(with_tokens(docs.where(F.col(text).isNotNull()), text), keep)


def posting_occurrences(postings: DataFrame) -> DataFrame:
    """One tuple per token occurrence: each posting repeated tf times."""
    cols = [c for c in postings.columns]
    return (
        postings.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("tf").cast("int"))).alias("_rep"))
        .drop("_rep")
    )


def document_frequencies(postings: DataFrame) -> DataFrame:
    """``(term, doc_freq, coll_freq)``; partial aggregation absorbs hot terms."""
    return postings.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"),
        F.sum("tf").cast("bigint").alias("coll_freq"),
    )
