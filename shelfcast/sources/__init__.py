"""Readers and writers for the six retail source tables."""

from shelfcast.sources.tables import (
    SCHEMAS,
    Sources,
    csv_scan,
    csv_sink,
    load_sources,
    read_table,
    write_table,
)

__all__ = ["SCHEMAS", "Sources", "csv_scan", "csv_sink", "load_sources", "read_table", "write_table"]
