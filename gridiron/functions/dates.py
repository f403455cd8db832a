"""Football-season arithmetic on dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridiron.functions.cells import col_of

# A season is named for the year it starts; games after this month belong to
# that year's season, earlier ones to the season before.
SEASON_TURN_MONTH = 9

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(text: Column | str) -> Column:
    """``YYYY-MM-DD`` text as a date; anything else (bad days included) is NULL."""
    t = col_of(text)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def season_of_date(d: Column | str, turn_month: int = SEASON_TURN_MONTH) -> Column:
    """The date's year when its month is after ``turn_month``, else the year before."""
    d = col_of(d)
    return F.when(F.month(d) > turn_month, F.year(d)).otherwise(F.year(d) - 1).cast("int")


def season_of_text(url: Column | str) -> Column:
    """The four-digit season inside a page url such as ``.../gamelog/2014/``."""
    return F.regexp_extract(col_of(url), r"/([0-9]{4})/", 1).try_cast("int")
