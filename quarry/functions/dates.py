"""Date helpers: tolerant day parsing and release seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, then a one- or two-digit month and day, separated by hyphens.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Month ranges of the seasons; every other month, and a missing date, is winter.
SEASON_MONTHS = {"Spring": (3, 5), "Summer": (6, 8), "Autumn": (9, 11)}
SEASON_ORDER = ["Winter", "Spring", "Summer", "Autumn"]


def parse_ymd(c) -> Column:
    """Parse 'YYYY-M-D' text to a date; other text, or an impossible day, gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(YMD_PATTERN), F.try_to_date(col, "yyyy-M-d"))


def season_of(date_col, missing: str | None = "Winter") -> Column:
    """Season of a date by month; NULL dates get ``missing``."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    month = F.month(col)
    expr = None
    for season, (lo, hi) in SEASON_MONTHS.items():
        cond = month.between(lo, hi)
        expr = F.when(cond, season) if expr is None else expr.when(cond, season)
    expr = expr.when(col.isNotNull(), "Winter")
    return expr.otherwise(F.lit(missing)) if missing is not None else expr
