"""Surrogate and object keys, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a null part of a surrogate key; it must equal the value
# the star schema's consumers already join on.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Layout of a landed object's key: station and requested day as partitions.
OBJECT_KEY_FORMAT = "raw/station_id=%s/ingestion_date=%s/observations.json"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Lowercase hex MD5 of the parts as text joined by ``-``.

    Dates render as ``YYYY-MM-DD``; a null part renders as ``NULL_KEY_PART``.
    Every part is coalesced first because ``concat_ws`` would otherwise skip
    nulls and shift the remaining parts.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def object_key(station_id: Column | str, ingestion_date: Column | str) -> Column:
    """Key of the landed payload object for a station and requested day."""
    return F.format_string(OBJECT_KEY_FORMAT, _col(station_id), _col(ingestion_date).cast("string"))
