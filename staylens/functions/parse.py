"""Parsing of the raw text fields of listings and calendars.

Prices and coordinates arrive as text (``$1,200.00``, ``ask host``, ``''``);
amenities arrive as a brace list (``{TV,"Wireless Internet"}``). Bad values
become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.text import ASCII_LOWER, ASCII_UPPER

# Leading or trailing ASCII white space (space, tab, LF, CR, VT, FF).
_ASCII_STRIP = r"^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$"

# Leading or trailing Unicode white space (the White_Space property).
_WS = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_UNICODE_STRIP = rf"^[{_WS}]+|[{_WS}]+$"


# A decimal number, with or without an exponent; white space around it is ignored.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_double(text: Column) -> Column:
    """Text to a finite double, null when it is not a decimal number (``85d``, ``NaN``)."""
    # in one condition: nested ones would match the pattern twice for every value
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_price(text: Column) -> Column:
    """``$1,200.00`` to 1200.0: drop ``$`` and ``,``, read as a double, else null."""
    bare = F.replace(F.replace(text, F.lit("$"), F.lit("")), F.lit(","), F.lit(""))
    return parse_double(bare)


def strip_ascii(text: Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(text, _ASCII_STRIP, "")


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, _UNICODE_STRIP, "")


def parse_amenities(text: Column) -> Column:
    """Brace list to an array of items, exactly as the ranking compares them.

    Removes ``{``, ``}`` and ``"``, lower-cases A-Z, strips the whole string
    and splits on commas. Items keep inner and outer spaces and repeats, ``{}``
    gives one empty item and null stays null.
    """
    bare = F.translate(text, ASCII_UPPER + '{}"', ASCII_LOWER)
    return F.split(strip_ascii(bare), ",")


def tidy_amenities(text: Column) -> Column:
    """Brace list to a set of tidy items: each stripped and fully lower-cased,
    empty items dropped, repeats removed. Null stays null."""
    bare = F.translate(text, '{}"', "")
    items = F.transform(F.split(bare, ","), lambda item: F.lower(strip_unicode(item)))
    return F.array_distinct(F.filter(items, lambda item: item != ""))


def shared_item_count(items: Column, anchor_items: Column) -> Column:
    """How many of ``items`` (repeats counted) occur in ``anchor_items``.

    ``array_intersect`` would de-duplicate, so the count filters instead.
    """
    return F.size(F.filter(items, lambda item: F.array_contains(anchor_items, item))).cast("long")
