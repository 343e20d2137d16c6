"""Hand-worked cases for the semantics that are easy to get wrong, on rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridsight.functions.clock import floor_raster, in_bucket_head
from gridsight.functions.signal import center_on_nominal, deadband
from gridsight.operators import  seasonal
from gridsight.operators.balance import sum_components
from gridsight.operators.buckets import bucket_aggregate
from gridsight.operators.ordering import blocked_lags, contiguous_folds, positions
from gridsight.operators.resample import day_extent, indicator_features

UTC = dt.timezone.utc


def utc(*a):
    return dt.datetime(*a)


@pytest.fixture(scope="module")
def zurich(spark):
    return spark.createDataFrame([(1, "Europe/Zurich")], "area_id long, tz string")


def test_repeated_autumn_hour_gives_two_buckets(spark):
    # 02:20+02:00 and 02:20+01:00 on 2022-10-30 are 00:20 and 01:20 UTC
    df = spark.createDataFrame([(utc(2022, 10, 30, 0, 20),), (utc(2022, 10, 30, 1, 20),)], "ts timestamp")
    got = sorted(r[0] for r in df.select(floor_raster("ts")).collect())
    assert got == [utc(2022, 10, 30, 0, 15), utc(2022, 10, 30, 1, 15)]


def test_bucket_head_is_closed_at_five_minutes(spark):
    base = utc(2022, 10, 3, 10, 0)
    offsets = [dt.timedelta(0), dt.timedelta(minutes=5), dt.timedelta(minutes=5, microseconds=1), dt.timedelta(minutes=14, seconds=59)]
    df = spark.createDataFrame([(base + o,) for o in offsets], "ts timestamp")
    kept = [r[0] for r in df.where(in_bucket_head("ts")).orderBy("ts").collect()]
    assert kept == [base, base + dt.timedelta(minutes=5)]


def _indicator(spark, rows):
    return spark.createDataFrame([(1, t, v) for t, v in rows], "area_id long, ts timestamp, indicator double")


def test_indicator_mean_over_six_head_minutes(spark, zurich):
    # local 2022-10-03 00:00 is 2022-10-02 22:00 UTC
    m = utc(2022, 10, 2, 22, 0)
    rows = [(m, 1.0), (m + dt.timedelta(minutes=2, seconds=30), 50.0), (m + dt.timedelta(minutes=3), None),
            (m + dt.timedelta(minutes=5), 2.0), (m + dt.timedelta(minutes=6), 100.0)]
    out = {r["ts"]: r["indicator"] for r in indicator_features(_indicator(spark, rows), zurich).collect()}
    assert len(out) == 96
    assert out[m] == pytest.approx(0.5)
    assert all(v == 0 for t, v in out.items() if t != m)


def test_last_row_at_midnight_falls_outside_the_spine(spark, zurich):
    noon = utc(2022, 10, 3, 10, 0)
    midnight = utc(2022, 10, 3, 22, 0)  # local 2022-10-04 00:00
    out = {r["ts"]: r["indicator"] for r in indicator_features(_indicator(spark, [(noon, 6.0), (midnight, 9.0)]), zurich).collect()}
    assert len(out) == 96 and out[noon] == pytest.approx(1.0) and midnight not in out


@pytest.mark.parametrize("noon,minutes,buckets", [(utc(2022, 10, 30, 11, 0), 1500, 100), (utc(2023, 3, 26, 10, 0), 1380, 92)])
def test_clock_change_days(spark, zurich, noon, minutes, buckets):
    ind = _indicator(spark, [(noon, 1.0)])
    assert day_extent(ind, zurich).first()["n_minutes"] == minutes
    assert indicator_features(ind, zurich).count() == buckets


def test_deadband_edges_are_floating_point(spark):
    df = spark.createDataFrame([(50.019,), (50.02,), (49.98,), (None,)], "va double")
    got = [r[0] for r in df.select(deadband(center_on_nominal("va"))).collect()]
    assert got[0] == 0.0 and got[1] == pytest.approx(0.02) and got[1] != 0 and got[2] == pytest.approx(-0.02) and got[3] is None


def test_bucket_statistics(spark):
    t = utc(2022, 10, 3, 10, 0)
    rows = [(1, t, t, v) for v in (1.0, 2.0, 3.0, 4.0, None)] + [(2, t, t, 1.0)]
    head = spark.createDataFrame(rows, "area_id long, bucket timestamp, ts timestamp, va double")
    out = {r["area_id"]: r for r in bucket_aggregate(head, F.col("va"), {"q20": "q20", "q80": "q80", "m": "mean", "s": "std"}).collect()}
    assert out[1]["q20"] == pytest.approx(1.6) and out[1]["q80"] == pytest.approx(3.4)
    assert out[1]["m"] == pytest.approx(2.5) and out[1]["s"] == pytest.approx(1.290994, abs=1e-6)
    assert out[2]["s"] is None


def test_missing_component_makes_sum_missing(spark):
    df = spark.createDataFrame([(2.0, 3.0, 1.0, 1.0), (2.0, None, 1.0, 1.0)], "wind_offshore double, wind_onshore double, forecast_wind_offshore double, forecast_wind_onshore double")
    assert [r["wind"] for r in sum_components(df).collect()] == [5.0, None]


@pytest.mark.parametrize("block_rows", [6, 7, 4096])
def test_lags_count_rows_across_blocks(spark, block_rows):
    ts = [utc(2022, 10, 1, 0, 0) + dt.timedelta(minutes=15 * i + (600 if i > 3 else 0)) for i in range(7)]
    df = spark.createDataFrame([(1, t, float(i + 1)) for i, t in enumerate(ts)], "area_id long, ts timestamp, x double")
    pos = positions(df, ["area_id"], ["ts"], F.to_date("ts"), out="pos")
    out = blocked_lags(pos, ["area_id"], "pos", {"d0": ("x", 2), "d3": ("x", 5)}, block_rows=block_rows).orderBy("ts").collect()
    assert [r["d0"] for r in out] == [None, None, 1.0, 2.0, 3.0, 4.0, 5.0]
    assert [r["d3"] for r in out] == [None] * 5 + [1.0, 2.0]


def test_blocked_lags_equal_plain_lag_on_random_series(spark):
    rnd = random.Random(5)
    rows, t = [], utc(2022, 10, 1)
    for area in (1, 2, 3):
        t = utc(2022, 10, 1)
        for _ in range(rnd.randint(50, 400)):
            t += dt.timedelta(minutes=15 * rnd.choice([1, 1, 1, 2, 40, 300]))
            rows.append((area, t, rnd.random()))
    df = spark.createDataFrame(rows, "area_id long, ts timestamp, x double")
    pos = positions(df, ["area_id"], ["ts"], F.to_date("ts"), out="pos")
    got = blocked_lags(pos, ["area_id"], "pos", {"l2": ("x", 2), "l5": ("x", 5)}, block_rows=16).select("area_id", "ts", "l2", "l5")
    w = Window.partitionBy("area_id").orderBy("ts")
    exp = df.select("area_id", "ts", F.lag("x", 2).over(w).alias("l2"), F.lag("x", 5).over(w).alias("l5"))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_seasonal_ratio_cases(spark, zurich):
    t = [utc(2022, 10, 3, 10, 0) + dt.timedelta(days=d) for d in range(3)]
    rows = [(1, t[0], 1.0, 5.0), (1, t[1], 3.0, 5.0), (1, t[2], None, 5.0)]
    df = spark.createDataFrame(rows, "area_id long, ts timestamp, x double, imbalance double").join(zurich, "area_id")
    out = seasonal.seasonal_normalize(df, ["x", "imbalance"], ["hour", "minute"]).orderBy("ts").collect()
    assert [r["x"] for r in out][:2] == [pytest.approx(0.476190, abs=1e-6), pytest.approx(1.428571, abs=1e-6)]
    assert out[2]["x"] is None and all(r["imbalance"] == 5.0 for r in out)
    for value, expected in ((-1.0, 1.111111), (-0.1, None)):
        one = spark.createDataFrame([(1, t[0], value)], "area_id long, ts timestamp, x double").join(zurich, "area_id")
        got = seasonal.seasonal_normalize(one, ["x"], ["hour", "minute"]).first()["x"]
        assert (got is None) if expected is None else got == pytest.approx(expected, abs=1e-6)


def test_eleven_rows_give_folds_of_4_4_3(spark):
    df = spark.createDataFrame([(1, utc(2022, 10, 1) + dt.timedelta(minutes=15 * i)) for i in range(11)], "area_id long, ts timestamp")
    folds = [r["fold"] for r in contiguous_folds(df, ["ts", "area_id"], F.col("ts")).orderBy("ts").collect()]
    assert folds == [0] * 4 + [1] * 4 + [2] * 3


def test_gap_runs_ignore_off_raster_rows_and_repeats(spark):
    from gridsight.operators.audit import quarter_gaps

    def q(i):
        return utc(2022, 10, 3) + dt.timedelta(minutes=15 * i)

    ts = [q(0), q(1), q(1), q(4), q(4) + dt.timedelta(minutes=5), q(5), q(9)]  # repeat at q(1), off-raster inside the gap
    df = spark.createDataFrame([(1, t) for t in ts] + [(2, q(0)), (2, q(1))], "area_id long, ts timestamp")
    got = [(r["area_id"], r["gap_start"], r["gap_end"], r["n_missing"]) for r in quarter_gaps(df).orderBy("gap_start").collect()]
    assert got == [(1, q(2), q(3), 2), (1, q(6), q(8), 3)]
