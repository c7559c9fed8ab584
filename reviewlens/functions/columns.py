"""Column-level functions.  All are native Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation, and all return null for null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space: every Unicode white-space character plus the four
# information separators U+001C..U+001F, which Python's str.split() also
# treats as white space.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"

# The 32 ASCII punctuation characters  !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION = r"\p{Punct}"

TWO_TO_32 = 4294967296.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def helpful_flag(c) -> Column:
    """0 when the helpfulness votes are exactly ``[0,0]`` (white space ignored), else 1."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
        (F.regexp_replace(c, r"\s", "") != F.lit("[0,0]")).cast("int")
    )


def review_length(c) -> Column:
    """Length of the text in Unicode code points."""
    return F.length(_col(c)).cast("int")


def rating_class(c) -> Column:
    """``Good`` for a rating of exactly 1, 2 or 3; any other non-null rating is ``Excellent``."""
    c = _col(c)
    return F.when(c.isin(1.0, 2.0, 3.0), F.lit("Good")).when(c.isNotNull(), F.lit("Excellent"))


def strip_punctuation(c) -> Column:
    """Delete ASCII punctuation without leaving a space, so ``don't`` becomes ``dont``."""
    return F.regexp_replace(_col(c), ASCII_PUNCTUATION, "")


def split_whitespace(c) -> Column:
    """Split on runs of white space and drop empty pieces; case is kept."""
    return F.filter(F.split(_col(c), WHITESPACE_RUN), lambda t: t != F.lit(""))


def remove_stopwords(tokens, words: Iterable[str]) -> Column:
    """Drop tokens whose lower-case form is one of ``words``; order and repeats are kept."""
    words = sorted(set(words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def tokenize(c, stopwords: Iterable[str]) -> Column:
    """The classifier's analyzer: strip punctuation, split on white space, drop stop words."""
    return remove_stopwords(split_whitespace(strip_punctuation(c)), stopwords)


def epoch_to_timestamp(c) -> Column:
    """Epoch seconds as a timestamp instant."""
    return F.timestamp_seconds(_col(c))


def utc_date(c) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def compact_json(c, schema: str) -> Column:
    """Re-serialise JSON text compactly (no spaces, double quotes); text that does not
    parse with ``schema`` is returned unchanged."""
    c = _col(c)
    return F.coalesce(F.to_json(F.from_json(c, schema, {"allowSingleQuotes": "true"})), c)


def name_paths(c) -> Column:
    """The lists of names in JSON text, or null unless the text is exactly one list of
    lists of strings (anything after it, single quotes, numbers and nulls all spoil it)."""
    c = _col(c)
    # Read as the only element of a list, and as the first of two: no text passes both that
    # holds more than one value or closes the list itself.
    alone = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    followed = F.try_parse_json(F.concat(F.lit("["), c, F.lit(",0]")))
    found = F.try_variant_get(alone, "$", "array<array<array<string>>>")
    names = "ARRAY<ARRAY<ARRAY<STRING>>>"
    right = F.schema_of_variant(alone).isin(names, names.replace("STRING", "VOID"), "ARRAY<ARRAY<VOID>>")
    right &= (F.size(found) == 1) & (F.size(F.try_variant_get(followed, "$", "array<variant>")) == 2)
    whole = F.forall(found[0], lambda path: path.isNotNull() & F.forall(path, lambda name: name.isNotNull()))
    return F.when(right & whole, found[0])


def md5_prefix(s) -> Column:
    """The first 8 hex digits of the MD5 digest of the UTF-8 string, as an integer in [0, 2^32)."""
    return F.conv(F.substring(F.md5(_col(s)), 1, 8), 16, 10).cast("bigint")



def is_missing(c, dtype: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = _col(c)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()
