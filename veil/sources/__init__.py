"""Scans and sinks: declared table schemas, text files by line, pipe-delimited dictionaries, table writes."""

from veil.sources.tables import (
    SCHEMAS,
    read_lines,
    read_pipe_snapshots,
    read_table,
    write_table,
)

__all__ = ["SCHEMAS", "read_lines", "read_pipe_snapshots", "read_table", "write_table"]
