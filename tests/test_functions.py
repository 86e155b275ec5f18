"""Column functions: keys, calendar parts and payload decoding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlake.functions import dates as D
from stationlake.functions import keys as K
from stationlake.functions import payload as P


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_surrogate_key_of_text_date_and_null(spark):
    row = one(
        spark,
        K.surrogate_key(F.lit("USW00999001")).alias("station"),
        K.surrogate_key(F.lit(dt.date(2024, 1, 1))).alias("day"),
        K.surrogate_key(F.lit(None).cast("string")).alias("null"),
        K.surrogate_key(F.lit("HILL-31"), F.lit(dt.date(2024, 1, 1))).alias("pair"),
    )
    assert row.station == "5fff7702d6ddb76106b8b1595479e038"
    assert row.day == "f867f4b1ba30bf4bbed342c32b89110c"
    assert row.null == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    assert row.pair == "9f5d26823cae43b42508c1a3237257dd"


def test_surrogate_key_keeps_null_position(spark):
    row = one(
        spark,
        K.surrogate_key(F.lit("a"), F.lit(None).cast("string")).alias("a_null"),
        K.surrogate_key(F.lit(None).cast("string"), F.lit("a")).alias("null_a"),
    )
    assert row.a_null != row.null_a


def test_object_key(spark):
    row = one(spark, K.object_key(F.lit("HILL-31"), F.lit(dt.date(2024, 1, 1))).alias("k"))
    assert row.k == "raw/station_id=HILL-31/ingestion_date=2024-01-01/observations.json"


def test_calendar_parts(spark):
    sunday = F.lit(dt.date(2024, 1, 7))
    wednesday = F.lit(dt.date(2024, 1, 3))
    row = one(
        spark,
        D.day_of_week_sunday0(sunday).alias("dow"),
        D.day_name(sunday, padded=True).alias("padded_day"),
        D.day_name(wednesday, padded=True).alias("wednesday"),
        D.month_name(F.lit(dt.date(2024, 9, 1)), padded=True).alias("september"),
        D.month_name(F.lit(dt.date(2024, 1, 1))).alias("january"),
    )
    assert row.dow == 0
    assert row.padded_day == "Sunday   "
    assert row.wednesday == "Wednesday"
    assert row.september == "September"
    assert row.january == "January"


def test_date_parsing(spark):
    row = one(
        spark,
        D.parse_date_strict(F.lit("2024-01-01T00:00:00")).alias("strict"),
        D.parse_date_prefix(F.lit("2024-01-01")).alias("prefix_short"),
        D.parse_date_prefix(F.lit("2024-01-01T13:00:00+02:00")).alias("prefix_long"),
    )
    assert row.strict == dt.date(2024, 1, 1)
    assert row.prefix_short == dt.date(2024, 1, 1)
    assert row.prefix_long == dt.date(2024, 1, 1)
    with pytest.raises(Exception):
        one(spark, D.parse_date_strict(F.lit("2024-01-01")).alias("bad"))


def test_utc_date(spark):
    row = one(spark, D.utc_date(F.lit("2024-03-01 23:59:59").cast("timestamp")).alias("d"))
    assert row.d == dt.date(2024, 3, 1)


@pytest.mark.parametrize(
    "body,state,count",
    [
        ('{"results": [{"value": 1}, {"value": 2}]}', "records", 2),
        ("{}", "missing", 0),
        ('{"results": null}', "null", 0),
        ('{"results": []}', "empty", 0),
        ('{"metadata": {}, "results": []}', "empty", 0),
    ],
)
def test_payload_state_and_count(spark, body, state, count):
    row = one(spark, P.results_state(F.lit(body)).alias("s"), P.record_count(F.lit(body)).alias("n"))
    assert (row.s, row.n) == (state, count)


def test_json_validity(spark):
    rows = spark.createDataFrame([("{}",), ('{"results": [',), (None,), ("<html>bad gateway</html>",)], "b string")
    got = [r.ok for r in rows.select(P.is_json("b").alias("ok")).collect()]
    assert got == [True, False, False, False]


def test_record_station_prefix(spark):
    row = one(
        spark,
        P.record_station(F.lit("GHCND:HILL-31")).alias("a"),
        P.record_station(F.lit("HILL-31")).alias("b"),
    )
    assert row.a == row.b == "HILL-31"


@pytest.mark.parametrize(
    "body, valid",
    [("{}", True), ("[]", True), ("", False), ('{"results": []}<html>', False), ('{"results": [{"va', False), ('{"a": 1, "a": 2}', True), ("{},{}", False)],
)
def test_only_whole_json_texts_are_valid(spark, body, valid):
    assert one(spark, P.is_json(F.lit(body)).alias("j")).j == valid
    if valid:
        assert one(spark, P.record_count(F.lit(body)).alias("n")).n == 0
    else:
        with pytest.raises(Exception, match="not valid JSON"):
            one(spark, P.record_count(F.lit(body)).alias("n"))
