"""Declared schemas of every table the library reads or writes."""

from pyspark.sql import types as T

# Exact number types: the raw table keeps the warehouse's wide decimal, the
# lake keeps the narrower decimal its flattening casts to.
WAREHOUSE_VALUE = T.DecimalType(38, 9)
LAKE_VALUE = T.DecimalType(18, 3)

RAW_READINGS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("value", WAREHOUSE_VALUE),
        T.StructField("ingestion_date", T.DateType()),
    ]
)

BRONZE_OBJECTS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("requested_on", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("responded_at", T.TimestampType()),
    ]
)

STATION_LIST = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("listed_on", T.DateType()),
    ]
)

RUN_CALENDAR = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("mode", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("load_lookback_days", T.IntegerType()),
        T.StructField("triggered_at", T.TimestampType()),
    ]
)

# One element of a payload's ``results`` array.  Every field is read as text:
# a JSON number keeps its literal text and is cast exactly afterwards, so a
# quoted or unquoted number never silently turns into null.
PAYLOAD_RECORD = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

PAYLOAD = T.StructType([T.StructField("results", T.ArrayType(PAYLOAD_RECORD))])

SILVER_WAREHOUSE = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("reading_value", WAREHOUSE_VALUE),
        T.StructField("ingestion_date", T.DateType()),
    ]
)

SILVER_LAKE = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("value", LAKE_VALUE),
    ]
)

TABLES = {
    "raw_readings": RAW_READINGS,
    "bronze_objects": BRONZE_OBJECTS,
    "api_responses": API_RESPONSES,
    "station_list": STATION_LIST,
    "run_calendar": RUN_CALENDAR,
}

FACT_WIDE = T.StructType(
    [
        T.StructField("observation_key", T.StringType()),
        T.StructField("station_key", T.StringType()),
        T.StructField("date_key", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("temp_max_c", WAREHOUSE_VALUE),
        T.StructField("temp_min_c", WAREHOUSE_VALUE),
        T.StructField("precipitation_mm", WAREHOUSE_VALUE),
        T.StructField("snowfall_mm", WAREHOUSE_VALUE),
    ]
)
