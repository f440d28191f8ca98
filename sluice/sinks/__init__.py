"""Writers: Parquet and CSV files, lake tables, database tables and topics."""
from sluice.sinks.jdbc import sink_jdbc
from sluice.sinks.topics import sink_topic, to_messages

__all__ = [ "sink_jdbc",
           "sink_topic", "to_messages"]
