"""Readers of the export tables and writers of the published datasets."""

from hmis_analytics.sources.tables import ExportTables, read_table
from hmis_analytics.sources.sinks import write_table, write_partitioned

__all__ = ["ExportTables", "read_table", "write_table", "write_partitioned"]
