"""Repairing payload text before XML parsing."""

from pyspark.sql import Column, functions as F

# One run of dots at the very start of the text.
LEADING_DOTS = r"^\.+"
# Every code point of Unicode general category C: control (tab, newline,
# U+0001), format (U+200B, U+FEFF), private use, surrogates and unassigned.
INVISIBLE = r"\p{C}"


def strip_leading_dots(text: Column) -> Column:
    return F.regexp_replace(text, LEADING_DOTS, "")


def strip_invisible(text: Column) -> Column:
    return F.regexp_replace(text, INVISIBLE, "")


def repair_payload(text: Column) -> Column:
    """Dots first, then category C; so a control character before the dots keeps them."""
    return strip_invisible(strip_leading_dots(text))
