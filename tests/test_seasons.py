"""Snow seasons and diurnal ranges on a few hand-built wide-fact rows."""

import datetime as dt
from decimal import Decimal

from stationlake.operators import climate

FACT = (
    "station_id string, observation_date date, temp_max_c decimal(38,9), temp_min_c decimal(38,9), "
    "precipitation_mm decimal(38,9), snowfall_mm decimal(38,9)"
)


def d(s):
    return dt.date.fromisoformat(s)


def test_a_winter_spans_new_year_and_counts_only_reported_days(spark):
    rows = [
        ("S", d("2023-06-30"), None, None, None, Decimal(4)),   # last day of the 2022 season
        ("S", d("2023-07-01"), None, None, None, Decimal(0)),   # first day of the 2023 season
        ("S", d("2023-12-20"), None, None, None, Decimal(5)),
        ("S", d("2024-01-03"), None, None, None, Decimal(2)),
        ("S", d("2024-02-01"), None, None, None, None),         # not reported: not counted
        ("S", None, None, None, None, Decimal(9)),              # undated: not counted
        ("T", d("2024-01-01"), None, None, None, None),         # no reported day: no row
    ]
    out = climate.snow_season_summary(spark.createDataFrame(rows, FACT))
    got = {(r.station_id, r.season): r for r in out.collect()}
    assert set(got) == {("S", 2022), ("S", 2023)}
    winter = got[("S", 2023)]
    assert (winter.reported_days, winter.snow_days) == (3, 2)
    assert winter.total_snowfall == Decimal(7)
    assert (winter.first_snow, winter.last_snow) == (d("2023-12-20"), d("2024-01-03"))
    spring = got[("S", 2022)]
    assert (spring.snow_days, spring.first_snow, spring.last_snow) == (1, d("2023-06-30"), d("2023-06-30"))


def test_a_season_without_snow_keeps_null_dates(spark):
    rows = [("S", d("2023-08-01"), None, None, None, Decimal(0))]
    (r,) = climate.snow_season_summary(spark.createDataFrame(rows, FACT)).collect()
    assert (r.snow_days, r.first_snow, r.last_snow) == (0, None, None)


def test_diurnal_range_uses_days_with_both_temperatures(spark):
    rows = [
        ("S", d("2024-03-01"), Decimal(10), Decimal(2), None, None),
        ("S", d("2024-03-02"), Decimal(12), Decimal(-2), None, None),
        ("S", d("2024-03-03"), Decimal(30), None, None, None),
    ]
    (r,) = climate.diurnal_temperature_range(spark.createDataFrame(rows, FACT)).collect()
    assert (r.year, r.month, r.days_used) == (2024, 3, 2)
    assert (r.avg_range, r.max_range) == (11.0, 14.0)
