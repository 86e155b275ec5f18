"""Approximate and fitted reports checked by brute force on the small tables."""

import math
from collections import defaultdict

import numpy as np
import pytest

from stationlake.plans import models, reports
from tests import helpers


@pytest.fixture(scope="module")
def fact_rows(spark):
    return models.fact_wide_view(spark, helpers.tables_dir("sf0.001")).collect()


def test_quantiles_are_input_values_within_rank_tolerance(spark, fact_rows):
    groups = defaultdict(list)
    for r in fact_rows:
        if r.observation_date is not None and r.temp_max_c is not None:
            groups[(r.station_id, r.observation_date.month)].append(float(r.temp_max_c))
    got = reports.approx_tmax_quantiles(spark, helpers.tables_dir("sf0.001")).collect()
    assert {(r.station_id, r.month) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r.station_id, r.month)])
        n = len(values)
        assert r.n == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_stations_respect_the_share_bounds(spark):
    raw = helpers.duck(helpers.tables_dir("sf0.001")).execute(
        "SELECT station_id, count(*) FROM raw_readings GROUP BY station_id"
    ).fetchall()
    total = sum(n for _, n in raw)
    exact = dict(raw)
    got = {r.station_id: r.rows_est for r in reports.approx_heavy_stations(spark, helpers.tables_dir("sf0.001")).collect()}
    for s, n in exact.items():
        if n / total >= 0.02:
            assert s in got
        if n / total < 0.01:
            assert s not in got
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.01 * total


def test_imputation_matches_least_squares(spark, fact_rows):
    train = defaultdict(list)
    for r in fact_rows:
        if r.observation_date is not None and r.temp_max_c is not None and r.temp_min_c is not None:
            train[r.station_id].append((float(r.temp_min_c), float(r.temp_max_c)))
    got = reports.impute_missing_tmax(spark, helpers.tables_dir("sf0.001")).collect()
    assert got
    for r in got:
        pts = train.get(r.station_id, [])
        x = np.array([p[0] for p in pts])
        y = np.array([p[1] for p in pts])
        tmin = float(r.temp_min_c)
        if len(pts) >= 2 and np.var(x) > 0:
            slope, intercept = np.polyfit(x, y, 1)
            assert r.method == "linear"
            assert r.predicted_tmax == pytest.approx(intercept + slope * tmin, rel=1e-6, abs=1e-6)
        elif pts:
            assert r.method == "offset"
            assert r.predicted_tmax == pytest.approx(tmin + float(np.mean(y - x)), abs=1e-6)
        else:
            assert r.method == "none" and r.predicted_tmax is None


def test_imputation_beats_the_station_mean_on_held_out_days(spark, fact_rows):
    from stationlake.operators import climate

    dated = [r for r in fact_rows if r.observation_date is not None and r.temp_max_c is not None and r.temp_min_c is not None]
    held = {(r.station_id, r.observation_date) for i, r in enumerate(sorted(dated, key=lambda r: (r.station_id, r.observation_date))) if i % 5 == 0}
    df = models.fact_wide_view(spark, helpers.tables_dir("sf0.001"))
    from pyspark.sql import functions as F

    masked = df.withColumn(
        "temp_max_c",
        F.when(
            F.struct("station_id", "observation_date").isin(*[F.struct(F.lit(s), F.lit(d)) for s, d in held]),
            F.lit(None),
        ).otherwise(F.col("temp_max_c")),
    )
    preds = {(r.station_id, r.observation_date): r.predicted_tmax for r in climate.impute_missing_tmax(masked).collect()}
    truth = {(r.station_id, r.observation_date): float(r.temp_max_c) for r in dated}
    means = defaultdict(list)
    for (s, d), v in truth.items():
        if (s, d) not in held:
            means[s].append(v)
    model_err = [abs(preds[k] - truth[k]) for k in held if preds.get(k) is not None]
    mean_err = [abs(np.mean(means[k[0]]) - truth[k]) for k in held if preds.get(k) is not None and means[k[0]]]
    assert model_err and np.median(model_err) <= np.median(mean_err)
