"""Text helpers: header names and canonical labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UTF-8 byte-order mark, and the same three bytes decoded as Latin-1.
BOM = "﻿"
LATIN1_BOM = "ï»¿"


def header_to_name(raw: str) -> str:
    """Snake-case column name of one export header, without a byte-order mark."""
    for mark in (BOM, LATIN1_BOM):
        if raw.startswith(mark):
            raw = raw[len(mark):]
            break
    return raw.lower().replace(" ", "_")


def header_name_col(raw: Column) -> Column:
    """Column form of :func:`header_to_name`."""
    stripped = F.regexp_replace(raw, f"^(?:{BOM}|{LATIN1_BOM})", "")
    return F.replace(F.lower(stripped), F.lit(" "), F.lit("_"))


# White-space characters removed around labels: space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"

# The same and every other character that Unicode counts as white space.
ANY_WHITE_SPACE = WHITE_SPACE + "\u0085\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def canonical_label(value: Column) -> Column:
    """Leading and trailing white space removed, then lower-cased.

    A character-set trim, cheaper per row than a regular expression.
    """
    return F.lower(F.trim(value, F.lit(WHITE_SPACE)))


def is_blank_text(value: Column) -> Column:
    """True for ``''`` and for text made only of white space; NULL for NULL."""
    return F.regexp_like(value, F.lit(r"^\s*$"))
