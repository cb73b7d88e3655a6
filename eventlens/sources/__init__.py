"""Inputs: raw tables with declared schemas, file streams and log text files."""

from eventlens.sources.lines import read_numbered_lines
from eventlens.sources.tables import read_table, stream_table

__all__ = ["read_numbered_lines", "read_table", "stream_table"]
