"""Sources and sinks: table scans, conforming, writes, views and row audits."""

from grainwise.sources.tables import conform_schema, inline_lookup, publish_view
from grainwise.sources.tables import row_count_audit, table_path, table_scan, write_table

__all__ = [
    "conform_schema",
    "inline_lookup",
    "publish_view",
    "row_count_audit",
    "table_path",
    "table_scan",
    "write_table",
]
