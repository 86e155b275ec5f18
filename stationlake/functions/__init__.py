"""Column-level functions: keys, calendar parts and payload decoding."""

from stationlake.functions.dates import (
    day_name,
    day_of_week_sunday0,
    days_between,
    month_name,
    parse_date_prefix,
    parse_date_strict,
    utc_date,
)
from stationlake.functions.keys import NULL_KEY_PART, object_key, surrogate_key
from stationlake.functions.payload import (
    PAGE_LIMIT,
    is_json,
    parse_payload,
    payload_records,
    record_count,
    record_station,
    results_state,
    to_payload_json,
)

__all__ = [
    "NULL_KEY_PART",
    "PAGE_LIMIT",
    "day_name",
    "day_of_week_sunday0",
    "days_between",
    "is_json",
    "month_name",
    "object_key",
    "parse_date_prefix",
    "parse_date_strict",
    "parse_payload",
    "payload_records",
    "record_count",
    "record_station",
    "results_state",
    "surrogate_key",
    "to_payload_json",
    "utc_date",
]
