"""Column expressions for tokens and raw field counts.

Two notions of document length exist in the project:

* **tokens** (what the indexer counts): lower-case the text, delete every
  character outside ``[a-z0-9_]`` and the five separators, then split on the
  separators.  Punctuation joins words (``stop-me`` gives ``stopme``), letters
  outside a-z vanish, vertical tab and no-break space do not separate.
* **raw fields** (what the statistics job counts): white-space separated
  fields by Java ``String.split`` rules, where an empty string is one field,
  leading white space adds an empty first field and trailing white space adds
  nothing.

All but :func:`split_tokens` are built-in Spark expressions, so they stay inside
whole-stage code generation and work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The token alphabet.
TOKEN_PATTERN = r"[a-z0-9_]+"
# Characters deleted before splitting: all but the token alphabet and the five
# token separators (space, tab, LF, CR, form feed).
NOT_TOKEN_OR_SEPARATOR = r"[^a-z0-9_ \t\n\r\f]"
# The six characters that separate raw fields: space, tab, LF, VT, FF, CR.
FIELD_SPACE = r"[ \t\n\x0B\f\r]"
RAW_FIELD = r"[^ \t\n\x0B\f\r]+"
LEADING_SPACE_THEN_FIELD = r"^[ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]"
BYTE_ORDER_MARK = "﻿"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_text(text: Column | str) -> Column:
    """Lower-cased text with everything but tokens and separators deleted."""
    return F.regexp_replace(F.lower(col_of(text)), F.lit(NOT_TOKEN_OR_SEPARATOR), F.lit(""))


def tokens(text: Column | str) -> Column:
    """Token array of a text; null for null text, empty when nothing survives."""
    return F.regexp_extract_all(normalized_text(text), F.lit(TOKEN_PATTERN), 0)


# What becomes of each byte of lower-cased UTF-8 text: 0 deleted, 1 part of a token, 2 separator.
_BYTE_KIND = np.zeros(256, dtype=np.uint8)
_BYTE_KIND[list(b"abcdefghijklmnopqrstuvwxyz0123456789_")] = 1
_BYTE_KIND[list(b" \t\n\r\f")] = 2


def split_tokens(lowered: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The tokens of lower-cased texts without nulls, one after the other, and how many each text has.

    The same tokens as :func:`tokens` gives, for use in Arrow batches.
    """
    bounds = np.frombuffer(lowered.buffers()[1], dtype=np.int32)[lowered.offset:lowered.offset + len(lowered) + 1]
    data = lowered.buffers()[2]
    if data is None or bounds[0] == bounds[-1]:
        return pa.array([], pa.string()), np.zeros(len(lowered), dtype=np.int64)
    text = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]]
    kind = _BYTE_KIND[text]
    kept = np.flatnonzero(kind)
    begins = np.searchsorted(kept, bounds - bounds[0])
    word = kind[kept] == 1
    breaks = np.zeros(len(kept) + 1, dtype=bool)
    breaks[begins] = True
    starts = np.flatnonzero(word & (breaks[:-1] | ~np.append(False, word[:-1])))
    inside = np.append(0, np.cumsum(word))
    offsets = np.append(inside[starts], inside[-1]).astype(np.int32)
    letters = text[kept[word]]
    found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    return found, np.diff(np.searchsorted(starts, begins))


def token_count(text: Column | str) -> Column:
    """Number of tokens of a text, without building the array."""
    return F.regexp_count(normalized_text(text), F.lit(TOKEN_PATTERN)).cast("bigint")


def raw_length(text: Column | str) -> Column:
    """Raw field count by the statistics job's splitting rules.

    1 for an empty string, else the runs of non-white-space characters plus
    one when the text starts with white space and holds something else, so a
    white-space-only string counts 0.  Null stays null.
    """
    t = col_of(text)
    fields = F.regexp_count(t, F.lit(RAW_FIELD)) + t.rlike(LEADING_SPACE_THEN_FIELD).cast("int")
    return F.when(t == "", F.lit(1)).otherwise(fields).cast("bigint")


def strip_trailing_cr(text: Column | str) -> Column:
    """Remove one carriage return at the very end."""
    return F.regexp_replace(col_of(text), F.lit("\r\\z"), F.lit(""))


def strip_leading_bom(text: Column | str) -> Column:
    """Remove one U+FEFF byte-order mark at the very start."""
    return F.regexp_replace(col_of(text), F.lit("\\A" + BYTE_ORDER_MARK), F.lit(""))


def clean_line(text: Column | str) -> Column:
    """A corpus line as the producer sends it: BOM and CR terminator removed."""
    return strip_trailing_cr(strip_leading_bom(text))


def has_ascii_letter(text: Column | str) -> Column:
    """Whether a line holds a word worth publishing (an ASCII letter)."""
    return col_of(text).rlike("[A-Za-z]")


def utf8_length(text: Column | str) -> Column:
    """Byte length of the UTF-8 encoding."""
    return F.octet_length(col_of(text)).cast("bigint")
