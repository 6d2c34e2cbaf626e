"""Readers for the named tables and raw text folders, and writers for result lines."""

from simtrend.sources.tables import distinct_rows, read_table

__all__ = [
    "distinct_rows",
    "read_table",
]
