"""Readers with declared schemas, and writers for reports and partitioned outputs."""

from quarry.sources.tables import SCHEMAS, read_table
from quarry.sources.text import read_delimited, read_csv_inferred, read_matrix

__all__ = ["SCHEMAS", "read_table", "read_delimited", "read_csv_inferred", "read_matrix"]
