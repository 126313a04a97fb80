"""Column expressions shared by the operators; all are Spark built-ins."""

from eventloom.functions.json import is_json_object, json_text_if_object
from eventloom.functions.text import blank_to_null, empty_to_null, uuid_or_null
from eventloom.functions.times import (
    rfc3339_timestamp,
    seconds_between,
    utc_date,
    utc_hour,
)

__all__ = [
    "blank_to_null",
    "empty_to_null",
    "is_json_object",
    "json_text_if_object",
    "rfc3339_timestamp",
    "seconds_between",
    "utc_date",
    "utc_hour",
    "uuid_or_null",
]
