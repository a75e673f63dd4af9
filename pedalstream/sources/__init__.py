"""Readers for the trip feed: tables, the message stream and landing files."""

from pedalstream.sources.files import feed_table_lines, read_feed_files, stream_feed_table
from pedalstream.sources.tables import load_table, table_path

__all__ = [
    "feed_table_lines",
    "load_table",
    "read_feed_files",
    "stream_feed_table",
    "table_path",
]
