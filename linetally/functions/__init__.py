"""Column expressions shared by the operators. All are native Spark expressions (no Python UDFs)."""

from linetally.functions.ids import INT64_TOKEN, int64_or_null, is_int64_token
from linetally.functions.text import CONTROL_CHARS, delimiter_pattern, java_trim, split_tokens
from linetally.functions.times import lenient_visit_times

__all__ = [
    "CONTROL_CHARS",
    "INT64_TOKEN",
    "delimiter_pattern",
    "int64_or_null",
    "is_int64_token",
    "java_trim",
    "lenient_visit_times",
    "split_tokens",
]
