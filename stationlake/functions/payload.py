"""Decoding of readings API payloads held as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake import schemas

# How many records the API returns at most for one request (single page).
PAGE_LIMIT = 1000

# Prefix the API puts in front of a station id in a record's station field.
STATION_FIELD_PREFIX = "GHCND:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(body: Column | str) -> Column:
    """Parse a payload body against the declared payload schema.

    Text that is not valid JSON fails the job instead of reading as an empty
    response.  The result is a struct with a ``results`` array that is null
    when the field is absent or JSON null; JSON other than an object has none.
    """
    is_object = _col(body).rlike(r"^\s*\{")
    return F.from_json(F.when(is_object, valid_json(body)).when(valid_json(body).isNotNull(), "{}"), schemas.PAYLOAD, {"mode": "FAILFAST"})


def valid_json(body: Column | str) -> Column:
    """The text as it is; one that is not valid JSON fails the job."""
    c = _col(body)
    return F.when(c.isNull() | is_json(c), c).otherwise(F.raise_error(F.concat(F.lit("malformed payload is not valid JSON: "), F.left(c, F.lit(80)))))


def payload_records(body: Column | str) -> Column:
    """The ``results`` array of a body, null when missing or JSON null."""
    return parse_payload(body).getField("results")


def is_json(body: Column | str) -> Column:
    """True when the whole text is one JSON value, false when it is not or is null.

    Read as the only element of an array, empty text and text after the value
    show; repeated field names are valid.
    """
    wrapped = F.concat(F.lit("["), _col(body), F.lit("]"))
    values = F.from_json(wrapped, "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.array_size(values) == 1, F.lit(False))


def results_state(body: Column | str) -> Column:
    """Why a body holds records or not: ``missing``, ``null``, ``empty`` or ``records``."""
    keys = F.json_object_keys(valid_json(body))
    records = payload_records(body)
    return (
        F.when(~F.coalesce(F.array_contains(keys, "results"), F.lit(False)), F.lit("missing"))
        .when(records.isNull(), F.lit("null"))
        .when(F.size(records) == 0, F.lit("empty"))
        .otherwise(F.lit("records"))
    )


def record_count(body: Column | str) -> Column:
    """Number of elements of ``results``; 0 when it is missing, null or empty."""
    return F.coalesce(F.array_size(payload_records(body)), F.lit(0)).cast("long")


def record_station(station_field: Column | str) -> Column:
    """A record's own station id with the API's prefix removed."""
    c = _col(station_field)
    return F.when(c.startswith(STATION_FIELD_PREFIX), F.substring(c, len(STATION_FIELD_PREFIX) + 1, 1 << 30)).otherwise(c)


def to_payload_json(results: Column | str) -> Column:
    """Encode an array of records back into a payload body."""
    return F.to_json(F.struct(_col(results).alias("results")))
