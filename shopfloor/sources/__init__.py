"""Landing-table readers and declared schemas."""

from shopfloor.sources.tables import Landing, read_table

__all__ = ["Landing", "read_table"]
