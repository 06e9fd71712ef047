"""Postings to posting lists.

Postings are shuffled once, by term and as flat rows.  Where they arrive, each
``(term, block)`` collects and sorts its postings, where a block is a range of
the sort key; then each term concatenates its already sorted blocks in block
order.  Sort keys are computed on arrival, so they never travel.  Gap encoding
runs inside the row afterwards.

Flat forms (:func:`flat_gap_postings`) avoid one-row-per-term arrays
altogether, for terms too large to hold as a single value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.encoding import gap_encode
from termloom.operators.ordered import previous_value
from termloom.sources.tables import deal_out

# Doc ids per block of the first aggregation level and of blocked lists.
DEFAULT_BLOCK_SIZE = 1 << 16
# Postings that one task may have to sort, when their number is known.
POSTINGS_PER_TASK = 1 << 22
# Leading characters of the decimal doc_id that form a block in string order.
STRING_BLOCK_PREFIX = 4


def _posting(with_key: Column | None = None) -> Column:
    fields = [F.col("doc_id"), F.col("tf"), F.col("doc_len")]
    if with_key is not None:
        fields = [with_key.alias("sort_key"), *fields]
    return F.struct(*fields)


def sorted_lists(
    postings: DataFrame,
    keys: list[str],
    element: Column,
    block: Column,
    out: str = "postings",
    n_postings: int | None = None,
) -> DataFrame:
    """Group ``postings`` by ``keys`` into arrays of ``element`` sorted ascending.

    ``block`` must be monotone in the sort order of ``element``.  Given the
    number of postings, ``n_postings``, there are so many tasks that none has
    to spill what it sorts, however large the index.
    """
    # Dealt out by the keys alone, which serves both aggregations.
    parts = deal_out(postings, keys, n_postings, POSTINGS_PER_TASK).groupBy(*keys, block.alias("_blk")).agg(
        F.sort_array(F.collect_list(element)).alias("_part")
    )
    whole = parts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("_blk", "_part"))).alias("_parts")
    )
    return whole.select(*keys, F.flatten(F.transform("_parts", lambda p: p["_part"])).alias(out))


def numeric_block(block_size: int = DEFAULT_BLOCK_SIZE) -> Column:
    return F.expr(f"doc_id div {int(block_size)}")


def posting_lists(
    postings: DataFrame,
    keys: tuple[str, ...] = ("term",),
    block_size: int = DEFAULT_BLOCK_SIZE,
    n_postings: int | None = None,
) -> DataFrame:
    """``(*keys, postings array<struct<doc_id, tf, doc_len>>)`` ascending by (doc_id, tf, doc_len).

    Every input row is kept, so repeated postings stay repeated.
    """
    return sorted_lists(postings, list(keys), _posting(), numeric_block(block_size), n_postings=n_postings)


def gap_encoded_lists(
    postings: DataFrame,
    keys: tuple[str, ...] = ("term",),
    block_size: int = DEFAULT_BLOCK_SIZE,
    n_postings: int | None = None,
) -> DataFrame:
    """``(*keys, postings array<struct<gap, tf, doc_len>>)``, numeric doc_id order, first gap from 0."""
    lists = posting_lists(postings, keys, block_size, n_postings)
    return lists.select(*keys, gap_encode("postings").alias("postings"))


def string_order_lists(postings: DataFrame, keys: tuple[str, ...] = ("term",), n_postings: int | None = None) -> DataFrame:
    """Lists sorted by the decimal text of doc_id (``"10" < "9"``), then tf and doc_len, gap-encoded in that order."""
    key = F.col("doc_id").cast("string")
    element = _posting(key)
    block = F.substring(key, 1, STRING_BLOCK_PREFIX)
    lists = sorted_lists(postings, list(keys), element, block, out="_sorted", n_postings=n_postings)
    lists = lists.select(
        *keys,
        F.transform(
            "_sorted", lambda x: F.struct(x["doc_id"].alias("doc_id"), x["tf"].alias("tf"), x["doc_len"].alias("doc_len"))
        ).alias("_by_text"),
    )
    return lists.select(*keys, gap_encode("_by_text").alias("postings"))


def index_entries(postings: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Term dictionary: ``(term, doc_freq, postings)`` with real doc_ids."""
    lists = posting_lists(postings, ("term",), block_size)
    return lists.select("term", F.size("postings").cast("bigint").alias("doc_freq"), "postings")


def blocked_lists(postings: DataFrame, block_size: int = 1024, keys: tuple[str, ...] = ("term",)) -> DataFrame:
    """``(*keys, block, postings)``: one bounded list per doc_id block, gaps restarting at the block start."""
    bs = int(block_size)
    block = F.expr(f"(doc_id - pmod(doc_id, {bs})) div {bs}")
    lists = postings.groupBy(*keys, block.alias("block")).agg(
        F.sort_array(F.collect_list(_posting())).alias("_sorted")
    )
    base = (F.col("block") * F.lit(int(block_size))).cast("bigint")
    return lists.select(*keys, F.col("block").cast("bigint").alias("block"), gap_encode("_sorted", base).alias("postings"))


def flat_gap_postings(postings: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``(term, doc_id, gap, tf, doc_len)``: gap from the term's previous doc_id, flat rows."""
    with_prev = previous_value(postings, ["term"], "doc_id", "doc_id", "_prev_doc", block_size)
    return with_prev.select(
        "term", "doc_id",
        (F.col("doc_id") - F.coalesce(F.col("_prev_doc"), F.lit(0))).cast("bigint").alias("gap"),
        "tf", "doc_len",
    )
