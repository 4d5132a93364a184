"""Helpers for string codes, which may have trailing spaces. Null, empty and all-space codes are treated as missing."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, lit, rtrim, substring

LEVEL2_CODE_LENGTH = 6


def is_blank(code: Column | str) -> Column:
    """Return true for null, empty and all-space values. The result is never null."""
    return coalesce(rtrim(code), lit("")) == ""


def all_non_blank(*codes: Column | str) -> Column:
    """Return true if none of the codes is blank. The result is never null."""
    condition = lit(True)
    for code in codes:
        condition &= isnotnull(code) & (rtrim(code) != "")
    return condition


def in_code_range(code: Column, low: str, high: str) -> Column:
    """Check ``low <= code < high`` lexicographically, so ``750B`` falls between ``7500`` and ``7600``."""
    return (code >= low) & (code < high)


def level2_code(hierarchy: Column | str) -> Column:
    """Return the level-2 prefix of a product hierarchy code, or the whole code if it is shorter."""
    return substring(hierarchy, 1, LEVEL2_CODE_LENGTH)
