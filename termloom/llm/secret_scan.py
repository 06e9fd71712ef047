"""Finds secrets in texts: by known patterns, and by how random a string of characters is.

Long runs of letters, digits and ``+ / _ -`` are candidates in texts where a
digit stands beside a letter.  A run's encoding
is the smallest alphabet that holds all its characters.  Three tests ask
whether the run could be drawn evenly from that alphabet: chi-squared of the
character counts, the number of runs in the upper and lower half of the
alphabet, and the correlation of neighbouring characters.

Passing is not enough, for a short word passes by chance.  So every run also
gets a bound on the probability that ordinary text changes between letters and
digits so often.  The bound falls with length, and the Benjamini-Hochberg rule
over all runs of all documents sets how small it must be for at most one in a
hundred findings to be false.

Everything here is DataFrame functions.  Each text is read once; only spans go on.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.common import table
from termloom.operators.postings import with_columns_once
from termloom.sources.staging import stage

#: Pattern, the group that holds the secret, and the fewest characters of it, by kind.
PATTERNS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Quick tests of a whole text that spare most texts the search: a value that could be assigned, and a digit beside a letter.
ASSIGNED = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}"""
CHANGE = "[0-9](?:[A-Za-z]|(?<=[A-Za-z][0-9]))"
#: What the randomness tests find; such a span may lie in one of a pattern and then confirms it.
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)
MIN_RUN = 20
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}" % MIN_RUN

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
#: Alphabets of common encodings, the smaller ones first.
ALPHABETS = (DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER, DIGITS + UPPER + LOWER,
             UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_")
#: The three tests' squared deviations add up to a chi-squared value of three degrees; random runs exceed this one time in a thousand.
MOST_DEVIATION = 16.27
#: How often neighbouring characters of ordinary long runs change between letter and digit, at most.
ORDINARY_CHANGES = 0.03
FALSE_DISCOVERIES = 0.01
#: Probabilities are counted by tenths of a power of ten; smaller ones than the last count as the last.
STEPS, LAST = 10, 400
_CHUNK = 512


def running_totals(numbers: Column) -> Column:
    """Sums of the first 1, 2, ... numbers of an array.  Chunks are summed apart, as every step copies the sums before it."""
    none = F.array().cast("array<long>")
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _CHUNK).cast("int")), lambda c: F.aggregate(
        F.slice(numbers, c * _CHUNK + 1, F.lit(_CHUNK)), F.struct(F.lit(0).cast("long").alias("total"), none.alias("upto")),
        lambda a, x: F.struct((a["total"] + x).alias("total"), F.concat(a["upto"], F.array(a["total"] + x)).alias("upto"))))
    whole = F.aggregate(chunks, F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<array<long>>").alias("parts")), lambda a, c: F.struct(
        (a["total"] + c["total"]).alias("total"), F.concat(a["parts"], F.array(F.transform(c["upto"], lambda x: x + a["total"]))).alias("parts")))
    return F.flatten(whole["parts"])


def _lengths(strings: Column) -> Column:
    return F.transform(strings, lambda s: F.length(s).cast("long"))


def matches(text: Column, pattern: str, group: int = 0, needs: str = "") -> Column:
    """What matches a pattern, and where: ``struct<found, value, steps>``; null without a match, or if ``needs`` matches nowhere.

    ``steps`` holds the code points between matches and in them, in turn.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern, -1)
    steps = F.flatten(F.zip_with(_lengths(between), _lengths(found), lambda gap, size: F.array(gap, F.coalesce(size, F.lit(0)))))
    return F.when(text.rlike(needs) & text.rlike(pattern), F.struct(
        found.alias("found"), (F.regexp_extract_all(text, F.lit(pattern), group) if group else found).alias("value"), steps.alias("steps")))


def _spans(name: str, build, least: int = 0) -> Column:
    """``build(i, start, end)`` of each match ``i`` with a value of at least so many characters; an empty array without matches."""
    upto = F.col(f"{name}_upto")
    chosen = F.filter(F.sequence(F.lit(0), F.size(f"{name}.found") - 1), lambda i: F.length(F.get(f"{name}.value", i)) >= least)
    return F.transform(chosen, lambda i: build(i, F.get(upto, i * 2), F.get(upto, i * 2 + 1)))


def alphabet(run: Column) -> Column:
    """The smallest alphabet that holds all characters of a run, or null."""
    return reduce(lambda other, letters: F.when(run.rlike(f"^[{letters.replace('-', '')}{'-' * ('-' in letters)}]+$"), F.lit(letters)).otherwise(other),
                  reversed(ALPHABETS), F.lit(None).cast("string"))


def deviation(run: Column, letters: Column) -> Column:
    """How far a run is from evenly drawn characters: the squared results of the three tests, each of mean 0 and variance 1 for random runs."""
    n, k = F.length(run).cast("double"), F.length(letters).cast("double")
    chars = F.split(run, "")
    repeats = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(run, c, F.lit(""))), F.lit(2.0)))
    uniform = (repeats * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    # Places in the alphabet, from -1 to 1.
    places = F.transform(chars, lambda c: (2.0 * F.instr(letters, c) - 1 - k) / k)
    products = F.zip_with(places, F.slice(places, 2, F.length(run)), lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    both = F.aggregate(products, F.struct(F.lit(0.0).alias("changes"), F.lit(0.0).alias("product")), lambda a, p: F.struct(
        (a["changes"] + (p < 0).cast("double")).alias("changes"), (a["product"] + p).alias("product")))
    runs = (both["changes"] * 2 - (n - 1)) / F.sqrt(n - 1)
    serial = both["product"] * 3 * k * k / (k * k - 1) / F.sqrt(n - 1)
    return uniform * uniform + runs * runs + serial * serial


def surprise(run: Column) -> Column:
    """Minus the power of ten of a bound (Chernoff's) on the probability that ordinary text of this length changes so often between letters and digits."""
    pairs = F.length(run) - 1
    changes = F.regexp_count(run, F.lit("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")) / pairs
    bound = changes * F.log(changes / ORDINARY_CHANGES) + F.when(changes < 1, (1 - changes) * F.log((1 - changes) / (1 - ORDINARY_CHANGES))).otherwise(0.0)
    return F.when(changes > ORDINARY_CHANGES, pairs * bound / math.log(10)).otherwise(0.0)


def _least_surprise(scanned: DataFrame) -> int:
    """The Benjamini-Hochberg limit over all runs, in steps: the lowest at which the runs expected by chance are few among those found."""
    levels = scanned.select(F.explode("runs.level").alias("level")).groupBy("level").count().collect()  # at most LAST + 1 rows
    runs, above, limit = sum(r["count"] for r in levels), 0, LAST + 1
    for level, n in sorted(map(tuple, levels), reverse=True):
        above += n
        if runs * 10 ** (-level / STEPS) <= FALSE_DISCOVERIES * above:
            limit = level
    return limit


def _scanned(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, runs)``: spans by pattern, and candidates with whether they pass the tests and their surprise in steps."""
    text = F.col("text")
    at = with_columns_once(docs.select("doc_id", "text"), run=matches(text, RUN, needs=CHANGE), **{
        kind: matches(text, pattern, group, ASSIGNED if kind == "assign" else "") for kind, (pattern, group, _) in PATTERNS.items()}).drop("text")
    at = with_columns_once(at, **{f"{kind}_upto": running_totals(F.col(f"{kind}.steps")) for kind in ("run", *PATTERNS)})

    def found(kind: int, name: str, least: int) -> Column:
        return _spans(name, lambda i, start, end: F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")), least)

    def candidate(i: Column, start: Column, end: Column) -> Column:
        run = F.get("run.found", i)
        return F.struct(start.alias("start"), end.alias("end"), run.alias("run"), alphabet(run).alias("letters"))

    def tested(r: Column) -> Column:
        return F.struct(r["start"].alias("start"), r["end"].alias("end"), F.coalesce(deviation(r["run"], r["letters"]) <= MOST_DEVIATION, F.lit(False)).alias("even"),
                        F.least(F.floor(surprise(r["run"]) * STEPS), F.lit(LAST)).cast("int").alias("level"))

    no_spans, no_runs = (F.array().cast(t) for t in ("array<struct<start:long,kind:int,end:long>>", "array<struct<start:long,end:long,even:boolean,level:int>>"))
    base = [F.coalesce(found(i, name, least), no_spans) for i, (name, (_, _, least)) in enumerate(PATTERNS.items())]
    return at.select("doc_id", F.concat(*base).alias("base"), F.coalesce(F.transform(_spans("run", candidate), tested), no_runs).alias("runs"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, spans)`` for every row: pattern spans and all spans, each ``array<struct<start, kind, end>>``.

    Places count code points, ends are exclusive, and ``kind`` is a place in
    ``KINDS``.  Null and empty texts have no spans; repeated rows and ids are
    treated alike, and an empty table gives no rows.
    """
    scanned = stage(_scanned(docs), "secrets")
    least = _least_surprise(scanned)
    random = F.transform(F.filter("runs", lambda r: r["even"] & (r["level"] >= least)),
                         lambda r: F.struct(r["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind"), r["end"].alias("end")))
    return scanned.select("doc_id", F.array_sort("base").alias("base"), F.array_sort(F.concat("base", random)).alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each pattern, a digest of the pattern spans, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("spans").alias("spans"))
