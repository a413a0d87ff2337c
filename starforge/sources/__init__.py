"""Sources and sinks: raw tables, CSV extracts, delta landing lines, versioned tables."""

from starforge.sources.store import TableStore, WriteResult
from starforge.sources.tables import SourceTables, read_bronze, read_landing_lines, read_table

__all__ = ["SourceTables", "TableStore", "WriteResult", "read_bronze",
           "read_landing_lines", "read_table"]
