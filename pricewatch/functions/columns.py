"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode White_Space: Java's \s under UNICODE_CHARACTER_CLASS (?U).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def normalized_text(c: Column) -> Column:
    """Lower-case by the full Unicode mapping and strip outer Unicode white space.

    ``trim`` only removes ASCII spaces, so the strip is a regular expression
    over the White_Space class (tabs, line breaks, no-break and ideographic
    spaces included). Null stays null.
    """
    return F.regexp_replace(F.lower(c), _OUTER_SPACE, "")


def present(c: Column, data_type: T.DataType) -> Column:
    """True when the value is neither null nor, for floating types, NaN."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def in_open_range(c: Column, low: float, high: float) -> Column:
    """low < c < high; null and NaN fail."""
    return c.isNotNull() & ~F.isnan(c.cast("double")) & (c > F.lit(low)) & (c < F.lit(high))


def in_closed_range(c: Column, low: float, high: float) -> Column:
    """low <= c <= high; null and NaN fail."""
    return c.isNotNull() & ~F.isnan(c.cast("double")) & (c >= F.lit(low)) & (c <= F.lit(high))


def salted_bucket(salt: str, key: Column) -> Column:
    """Integer value of the first 8 hex digits of md5(salt || key), modulo 10000.

    The result depends only on the key, so rows with equal keys always land
    together, whatever the partitioning, row order or run.
    """
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(10000))
