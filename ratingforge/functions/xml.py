"""Parsing payloads and testing their fields with built-in expressions."""

from pyspark.sql import Column, functions as F

from ratingforge import schemas

# Whole numbers with optional sign and surrounding spaces, as ids and counts may carry.
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"


# Comments and instructions, and CDATA, whose "!" stays when the first group replaces a match.
_NOT_TAGS = r"<!--(?s:.*?)-->|<\?(?s:.*?)\?>|<(!)\[CDATA\[(?s:.*?)\]\]>"
_REST_OF_TAG = r"""(?:\s(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)?>"""
_DECIMAL_TEXT = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def ends_with_root(text: Column) -> Column:
    """Whether nothing but comments, instructions and white space follows the root element.

    The reader stops at the root's end and would accept whatever comes after it.  The tags with the root's
    name are followed from level to level: the root ends where none is open, which must be at the last tag
    of the text.
    """
    tags = F.regexp_replace(text, _NOT_TAGS, "$1")
    name = F.regexp_extract(tags, r"<([A-Za-z_:][^\s/<>]*)", 1)
    same = F.regexp_extract_all(tags, F.concat(F.lit(r"</?\Q"), name, F.lit(r"\E(?:/>|" + _REST_OF_TAG + ")")), F.lit(0))
    # -1 before the root, 0 after it, and -2 if yet another element follows.
    step = lambda level, tag: (F.when(level.isin(0, -2), -2).when(tag.startswith("</"), level - 1)
                               .when(tag.endswith("/>"), F.greatest(level, F.lit(0))).otherwise(F.greatest(level, F.lit(0)) + 1))
    last = F.concat(F.lit("<"), F.substring_index(tags, "<", -1))
    return (F.aggregate(same, F.lit(-1), step) == 0) & (F.rtrim(F.regexp_replace(last, r"\s+$", "")) == F.element_at(same, -1))


def parse_payload(text: Column) -> Column:
    """The payload as a struct of ``schemas.PAYLOAD``; malformed text lands in the corrupt column
    or, if it goes on after its root element, gives NULL."""
    return F.when(ends_with_root(text), F.from_xml(text, schemas.PAYLOAD, schemas.PAYLOAD_OPTIONS))


def is_well_formed(parsed: Column) -> Column:
    """True when the reader parsed the payload (NULL input counts as not well-formed)."""
    return parsed.isNotNull() & parsed[schemas.CORRUPT_COLUMN].isNull()


def integer_or_null(text: Column) -> Column:
    """Text holding a whole number (spaces around allowed) as bigint, else NULL."""
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("bigint"))


def number_or_null(text: Column) -> Column:
    """Text holding a finite decimal number as double, else NULL."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)


def items_of(parsed: Column) -> Column:
    return F.coalesce(parsed["item"], F.array())


def comments_of(item: Column) -> Column:
    return F.coalesce(item["comments"]["comment"], F.array())


def or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))
