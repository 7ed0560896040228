"""Sources: table readers, Kafka topic readers and their file stand-ins."""

from tidepool.sources.kafka import topic_from_files, topic_source_options, topic_stream, topic_writer_options
from tidepool.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = [
    "SCHEMAS",
    "read_table",
    "stream_table",
    "table_path",
    "topic_from_files",
    "topic_source_options",
    "topic_stream",
    "topic_writer_options",
]
