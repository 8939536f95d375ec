"""Table specifications and typed readers for the applications' tables."""

from tablewright.sources.spec import Reference, TableSpec
from tablewright.sources.reader import read_table, read_tables, stream_folder, stream_table

__all__ = ["Reference", "TableSpec", "read_table", "read_tables", "stream_folder", "stream_table"]
