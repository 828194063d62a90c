"""Readers for tables, streams and blacklists."""

from clickguard.sources.blacklists import list_names, read_list_files, read_list_table, table_rows
from clickguard.sources.streams import kafka_stream, line_stream, table_stream
from clickguard.sources.tables import read_table

__all__ = [
    "kafka_stream",
    "line_stream",
    "list_names",
    "read_list_files",
    "read_list_table",
    "read_table",
    "table_rows",
    "table_stream",
]
