"""Strict parsing of decimal 64-bit page ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and decimal digits, nothing else (no plus sign, no spaces).
INT64_TOKEN = r"\A-?[0-9]+\z"


def is_int64_token(tok: Column) -> Column:
    """True when ``tok`` is an optional '-' and digits whose value fits a signed 64-bit integer."""
    return tok.rlike(INT64_TOKEN) & tok.try_cast("bigint").isNotNull()


def int64_or_null(tok: Column) -> Column:
    """The token's value ('0042' is 42), or NULL when it is not a valid 64-bit id."""
    return F.when(tok.rlike(INT64_TOKEN), tok.try_cast("bigint"))
