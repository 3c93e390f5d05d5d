"""Sources and sinks: declared-schema scans, lookups, mart writes and report exports."""

from finspark.sources.tables import (
    SourceTables,
    read_jdbc,
    read_lookup,
    read_query,
    read_table,
)
from finspark.sources.sinks import export_report, mart_path, sync_snapshot, write_table

__all__ = [
    "SourceTables",
    "export_report",
    "mart_path",
    "read_jdbc",
    "read_lookup",
    "read_query",
    "read_table",
    "sync_snapshot",
    "write_table",
]
