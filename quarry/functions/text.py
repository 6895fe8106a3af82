"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numeric import round_half_even


def format_percent(c, digits: int = 1) -> Column:
    """Render a share in percent as text such as '12.3%'; NULL stays NULL.

    The number is rounded half to even first, so the text shows that rounding.
    """
    col = F.col(c) if isinstance(c, str) else c
    rounded = round_half_even(col * 100.0, digits)
    return F.when(col.isNotNull(), F.concat(F.format_number(rounded, digits).cast("string"), F.lit("%")))


def contains_text(c, needle: str) -> Column:
    """Case-sensitive substring test; NULL input gives false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.contains(needle), F.lit(False))
