"""Where bus records and stored tables come from."""

from eventloom.sources.bus import (
    BUS_RECORD_SCHEMA,
    distinct_records,
    kafka_stream,
    read_records,
    records_stream,
    select_topics,
)
from eventloom.sources.tables import Tables

__all__ = [
    "BUS_RECORD_SCHEMA",
    "Tables",
    "distinct_records",
    "kafka_stream",
    "read_records",
    "records_stream",
    "select_topics",
]
