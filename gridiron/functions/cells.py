"""Column expressions for cell text and numbers.

Every stored stat is text. A cell has three empty states that scoring tells
apart: absent (NULL), blank (``''``) and a lone double quote, which the site
uses for zero. These helpers keep the work inside Spark's expression engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridiron.schemas import RATE_TYPE

INT_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lone_quote_to_zero(c: Column | str) -> Column:
    """A cell that is exactly one double quote becomes ``0``; all else unchanged."""
    c = col_of(c)
    return F.when(c == F.lit('"'), F.lit("0")).otherwise(c)


def is_zero_text(c: Column | str) -> Column:
    """Blank (spaces only included) or a lone double quote: both mean zero."""
    c = col_of(c)
    return (F.trim(c) == F.lit("")) | (c == F.lit('"'))


def count_is_bad(c: Column | str) -> Column:
    """True where a present cell is neither zero text nor a signed integer that fits an int."""
    c = col_of(c)
    return c.isNotNull() & ~is_zero_text(c) & count_value(c).isNull()


def count_value(c: Column | str) -> Column:
    """Count as a whole decimal: NULL when absent, 0 for zero text, NULL when unreadable or beyond an int."""
    c = col_of(c)
    trimmed = F.regexp_replace(F.trim(c), r"^\+", "")
    return (F.when(c.isNull(), F.lit(None).cast("decimal(20,0)"))
            .when(is_zero_text(c), F.lit(0).cast("decimal(20,0)"))
            .when(F.trim(c).rlike(INT_TEXT), trimmed.try_cast("int").cast("decimal(20,0)"))
            .otherwise(F.lit(None).cast("decimal(20,0)")))


def typed_int(c: Column | str) -> Column:
    """Integer from text: lone quote is 0, trailing % removed, blank or junk is NULL."""
    c = col_of(c)
    t = F.regexp_replace(F.trim(lone_quote_to_zero(c)), r"%$", "")
    t = F.regexp_replace(t, r"^\+", "")
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def typed_decimal(c: Column | str, type_name: str = RATE_TYPE) -> Column:
    """Decimal from text: lone quote is 0, trailing % removed, blank or junk is NULL."""
    c = col_of(c)
    t = F.regexp_replace(F.trim(lone_quote_to_zero(c)), r"%$", "")
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast(type_name))


def decode_basic_entities(c: Column) -> Column:
    """Decode ``&amp;``, ``&lt;`` and ``&gt;``, in that order, as the site's cells need."""
    c = F.replace(c, F.lit("&amp;"), F.lit("&"))
    c = F.replace(c, F.lit("&lt;"), F.lit("<"))
    return F.replace(c, F.lit("&gt;"), F.lit(">"))


def decode_name_entities(c: Column) -> Column:
    """Decode the entities that occur in names: quotes, apostrophes, angle brackets, ampersand."""
    c = F.replace(c, F.lit("&#x27;"), F.lit("'"))
    c = F.replace(c, F.lit("&#39;"), F.lit("'"))
    c = F.replace(c, F.lit("&quot;"), F.lit('"'))
    c = F.replace(c, F.lit("&lt;"), F.lit("<"))
    c = F.replace(c, F.lit("&gt;"), F.lit(">"))
    return F.replace(c, F.lit("&amp;"), F.lit("&"))


LINK_RE = r"(?s)<a\b[^>]*>(.*?)</a>"
TAG_RE = r"<[^>]*>"


def cell_text(c: Column | str) -> Column:
    """Visible text of a cell's inner markup: a link gives its link text, other
    tags are stripped, then ``&amp;``, ``&lt;`` and ``&gt;`` are decoded.

    Most cells hold plain text, which needs no search for tags."""
    c = col_of(c)
    linked = F.when(c.rlike(LINK_RE), F.regexp_extract(c, LINK_RE, 1)).otherwise(c)
    return decode_basic_entities(F.when(c.contains("<"), F.regexp_replace(linked, TAG_RE, "")).otherwise(c))


def int_or_null(c: Column | str) -> Column:
    """Plain integer text (optionally signed, spaces trimmed) as int, else NULL."""
    c = col_of(c)
    t = F.trim(c)
    return F.when(t.rlike(INT_TEXT), F.regexp_replace(t, r"^\+", "").try_cast("int"))


def row_fingerprint(*cells: Column) -> Column:
    """128 bits that tell rows of cells apart, also where one has a null and another a blank.

    Spark's hashes pass over nulls, so which cells are null is hashed as well.
    """
    parts = [*cells, *(cell.isNull() for cell in cells)]
    return F.struct(F.xxhash64(*parts).alias("low"), F.xxhash64(F.lit("high"), *parts).alias("high"))
