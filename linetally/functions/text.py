"""Tokenising and trimming text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: the set a Java-style trim removes from both ends.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))

# Line ends always separate tokens when text is read line by line.
LINE_ENDS = "\r\n"


def delimiter_pattern(delimiters: str) -> str:
    """A regex matching one or more of the given characters, each escaped by code point."""
    if not delimiters:
        raise ValueError("the delimiter set is empty")
    chars = "".join(f"\\x{{{ord(c):x}}}" for c in sorted(set(delimiters)))
    return f"[{chars}]+"


def split_tokens(text: Column, delimiters: str) -> Column:
    """Maximal non-empty runs of non-delimiter characters, in order; NULL text gives none."""
    parts = F.split(F.coalesce(text, F.lit("")), delimiter_pattern(delimiters), -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def java_trim(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.btrim(col, F.lit(CONTROL_CHARS))
