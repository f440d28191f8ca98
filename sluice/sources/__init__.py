"""Readers: files, lake tables, database tables and message topics."""

from sluice.sources.files import read_table, scan_csv, scan_parquet, scan_snapshot
from sluice.sources.generate import generate_rows
from sluice.sources.jdbc import scan_jdbc
from sluice.sources.topics import TOPIC_SCHEMA, scan_topic_batch, scan_topic_stream

__all__ = [
    "TOPIC_SCHEMA",
    "generate_rows",
    "read_table",
    "scan_csv",
    "scan_jdbc",
    "scan_parquet",
    "scan_snapshot",
    "scan_topic_batch",
    "scan_topic_stream",
]
