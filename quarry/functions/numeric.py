"""Numeric Column helpers: strict parsing, NaN handling, rounding and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one point (at least one
# digit), optional exponent. Anything else, such as 'n-a', 'NaN', '0.71d' or '3:21',
# is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def to_number(c) -> Column:
    """Lenient text-to-double: a value that is not a plain number becomes NULL.

    Spark's own cast accepts forms such as '1d', 'NaN' and 'Infinity'; those are
    rejected here so that bad tokens in numeric text never turn into numbers.
    """
    text = strip_space(_col(c).cast("string"))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def nan_to_null(c) -> Column:
    """NULL where a floating value is NaN."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def safe_divide(a, b, default=None) -> Column:
    """``a / b`` that gives ``default`` (NULL by default) for a zero or NULL divisor."""
    result = F.try_divide(_col(a), _col(b))
    return result if default is None else F.coalesce(result, F.lit(default))


def round_half_up(c, digits: int = 0) -> Column:
    """Round half away from zero on the value's shortest decimal form (1.005 -> 1.01)."""
    return F.round(_col(c), digits)


def round_half_even(c, digits: int = 0) -> Column:
    """Round half to even on the value's shortest decimal form (12.25 -> 12.2)."""
    return F.bround(_col(c), digits)
