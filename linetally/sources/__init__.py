"""Readers and writers: the Parquet input tables and the plain text formats the jobs exchange."""

from linetally.sources.tables import TABLE_SCHEMAS, read_table
from linetally.sources.textio import (
    read_count_file,
    read_lines,
    write_lines,
    write_tsv,
)

__all__ = ["TABLE_SCHEMAS", "read_table", "read_lines", "read_count_file", "write_lines", "write_tsv"]
