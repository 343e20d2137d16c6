import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsight.operators import coupling, drift, grid_frequency, published
from gridsight.operators.coupling import sliding_sums
from gridsight.plans import monitoring
from gridsight.schema import BALANCE_MEASURES
from tests.compare import assert_frames_match, duck

CASES = [
    (monitoring.imbalance_netting_job, monitoring.IMBALANCE_NETTING_SQL, ["area_id", "ts"]),
    (monitoring.lag_correlations_job, monitoring.LAG_CORRELATIONS_SQL, ["area_id", "signal", "lag"]),
    (monitoring.lags_as_published_job, monitoring.LAGS_AS_PUBLISHED_SQL, ["area_id", "ts"]),
    (monitoring.imbalance_settlement_job, monitoring.IMBALANCE_SETTLEMENT_SQL, ["area_id", "month"]),
    (monitoring.frequency_excursions_job, monitoring.FREQUENCY_EXCURSIONS_SQL, ["area_id", "start_ts"]),
    (monitoring.frequency_glitches_job, monitoring.FREQUENCY_GLITCHES_SQL, ["area_id", "ts", "device_id", "received_at", "va"]),
    (monitoring.meter_agreement_job, monitoring.METER_AGREEMENT_SQL, ["area_id", "device_id", "utc_date"]),
]
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql, keys):
    tables = request.getfixturevalue(folder)
    assert_frames_match(job(spark, tables), duck(tables, sql), keys)


def test_smaller_side_is_netted_whole(spark):
    rows = [(1, START, 30.0), (2, START, 10.0), (3, START, -20.0), (4, START, 0.0), (1, START + dt.timedelta(minutes=15), 5.0)]
    found = coupling.netted(spark.createDataFrame(rows, "area_id long, ts timestamp, imbalance double")).orderBy("ts", "area_id")
    assert [r.netted for r in found.collect()] == [15.0, 5.0, -20.0, 0.0, 0.0]


def test_lone_jump_is_a_glitch_and_a_lasting_deviation_is_not(spark):
    # seconds from five minutes before the hour, so that neighbours lie in two hours
    at = lambda area, values: [(area, START + dt.timedelta(minutes=55, seconds=75 * i), v, "x") for i, v in enumerate(values)]
    rows = at(1, [50.0, 50.01, None, 50.01, 0.0, 50.02]) + at(2, [49.5] * 6) + at(3, [50.0, 50.0, 50.0, 0.0])
    found = grid_frequency.judged(spark.createDataFrame(rows, "area_id long, ts timestamp, va double, note string"))
    assert found.count() == len(rows)
    assert [(r.area_id, r.va, r.n_neighbours, r.level) for r in found.where("glitch").collect()] == [(1, 0.0, 5, 50.01)]


def test_clean_readings_keep_every_row(spark, odd_dir, tmp_path):
    faults = monitoring.frequency_glitches_job(spark, odd_dir, str(tmp_path / "clean"))
    clean, before = spark.read.parquet(str(tmp_path / "clean")), monitoring.frequency(spark, odd_dir).distinct()
    assert clean.columns == before.columns and clean.count() == before.count()
    assert clean.where("va is null").count() == before.where("va is null").count() + faults.count()


def test_lags_reach_across_blocks(spark):
    rng = random.Random(9)
    rows = [(1, START + dt.timedelta(minutes=15 * q), rng.random(), 3.0) for q in range(60) if q % 7]
    table = spark.createDataFrame(rows, "area_id long, ts timestamp, imbalance double, flat double")
    found = {(r.signal, r.lag): r for r in coupling.lag_correlations(table, ["imbalance", "flat"], 2, 9, block=10).collect()}
    values = {ts: v for _, ts, v, _ in rows}
    for lag in range(2, 10):
        pairs = [(values[ts], values[past]) for ts in values if (past := ts - dt.timedelta(minutes=15 * lag)) in values]
        assert found["imbalance", lag].n_pairs == found["flat", lag].n_pairs == len(pairs)
        assert found["imbalance", lag].correlation == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1])
        assert found["flat", lag].correlation is None


def publications(spark, rows):
    """Balance rows from (area, quarter, minutes from the quarter to its publication, value)."""
    at = lambda quarter, late=0: START + dt.timedelta(minutes=15 * quarter + late)
    full = [(area, at(q), at(q, late), *[float(v)] * len(BALANCE_MEASURES)) for area, q, late, v in rows]
    return spark.createDataFrame(full, "area_id long, ts timestamp, published_at timestamp, " + ", ".join(f"{m} double" for m in BALANCE_MEASURES))


def test_lags_are_those_published_by_then(spark):
    rng = random.Random(7)
    rows = [(area, q, rng.choice([5, 20, 40, 2000, 6000]), rng.random()) for area in (1, 2) for q in range(300) if rng.random() < 0.9]
    rows += [(area, q, late + rng.choice([30, 3000]), rng.random()) for area, q, late, _ in rows if rng.random() < 0.2]
    found = published.lags_as_published(publications(spark, rows)).collect()
    assert len(found) == len({r[:2] for r in rows})
    for row in found:
        now = (row.ts.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 60
        known = {}
        for area, q, late, value in sorted(rows, key=lambda r: r[2]):
            if area == row.area_id and 15 * q < now and 15 * q + late <= now:
                known[q] = value
        newest = [known[q] for q in sorted(known, reverse=True)[:4]]
        assert [row[f"solar_delayed_{i}"] for i in range(4)] == newest + [None] * (4 - len(newest))


def test_a_revision_changes_only_later_lags(spark):
    rows = [(1, q, 10, q) for q in range(200)]
    revised = publications(spark, rows + [(1, 50, 120, 999)])  # due from quarter 58 on, when 50 is no longer a lag
    early = publications(spark, rows + [(1, 50, 20, 999)])  # due from quarter 52 on
    lags = lambda table: {r.ts: tuple(r)[3:] for r in published.lags_as_published(table).collect()}
    plain, changed = lags(publications(spark, rows)), lags(early)
    at = lambda q: (START + dt.timedelta(minutes=15 * q)).replace(tzinfo=None)
    assert lags(revised) == plain
    assert {ts for ts in plain if plain[ts] != changed[ts]} == {at(q) for q in (52, 53, 54)}


def test_excursions_cross_hours_and_gaps(spark):
    # minutes and readings: inside, then outside for over three hours with a gap, then inside, then one reading
    series = [(0, 50.0), (30, 50.3), (95, 49.5), (95, 50.0), (230, 50.5), (231, 50.1), (240, 49.8), (300, 50.0)]
    rows = [(1, START + dt.timedelta(minutes=m), v) for m, v in series] + [(2, START, 50.0)]
    found = grid_frequency.excursions(spark.createDataFrame(rows, "area_id long, ts timestamp, va double")).orderBy("start_ts").collect()
    assert [(r.n_readings, round(r.peak_deviation, 6), r.duration_seconds) for r in found] == [(3, 0.5, 12000.0), (1, -0.2, 0.0)]


def test_meters_are_measured_against_the_grid(spark):
    rows = [(1, "a", START, 50.0), (1, "b", START, 50.01), (2, "a", START, 50.05), (1, "a", START + dt.timedelta(minutes=1), 51.0)]
    found = grid_frequency.meter_agreement(spark.createDataFrame(rows, "area_id long, device_id string, ts timestamp, va double"))
    assert {(r.area_id, r.device_id): r.median_offset for r in found.collect()} == {(1, "a"): -0.01, (1, "b"): 0.0, (2, "a"): 0.04}


def test_drift_equals_a_plain_comparison(spark):
    rng = random.Random(8)
    draw = lambda n, top: [(rng.choice([None, *range(top)]), rng.gauss(top, 1), None if top == 5 else 1) for _ in range(n)]
    sides = draw(400, 5), draw(250, 7)
    tables = [spark.createDataFrame(rows, "ties int, spread double, gone int") for rows in sides]
    found = {r.feature: r for r in drift.feature_drift(*tables, ["ties", "spread", "gone"]).collect()}
    for i, name in enumerate(["ties", "spread"]):
        a, b = ([r[i] for r in rows if r[i] is not None] for rows in sides)
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        assert found[name].distance == pytest.approx(max(abs(share(a, x) - share(b, x)) for x in a + b))
        assert (found[name].n_train, found[name].n_test) == (len(a), len(b))
        assert found[name].mean_train == pytest.approx(sum(a) / len(a))
    assert (found["gone"].n_train, found["gone"].mean_train, found["gone"].distance) == (0, None, None)
    simple = [spark.createDataFrame([(v,) for v in values], "x int") for values in ([1, 2, 3], [2, 3, 4])]
    assert drift.feature_drift(*simple, ["x"]).first().distance == pytest.approx(1 / 3)


def test_drift_is_exact_with_more_values_than_ranges(spark):
    # made-up values with many ties, NaN (above all others) and infinities
    random = np.random.default_rng(3)
    sides = [np.concatenate([random.normal(m, 1, 3000).round(3), np.full(400, 0.5), [np.nan, np.inf, -np.inf]]) for m in (0, 0.1)]
    tables = [spark.createDataFrame([(float(x),) for x in side], "x double") for side in sides]
    _, ranks = np.unique(np.concatenate(sides), return_inverse=True)
    counts = [np.bincount(r, minlength=ranks.max() + 1) for r in np.split(ranks, 2)]
    expected = np.abs(np.cumsum(counts[0]) / len(sides[0]) - np.cumsum(counts[1]) / len(sides[1])).max()
    assert len(counts[0]) > drift.RANGES
    assert drift.feature_drift(*tables, ["x"]).first().distance == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("constant", [0, 3000])
def test_sliding_sums_equal_those_of_the_single_pairs(constant):
    # made-up signals with gaps; the first values of one are all the same
    random = np.random.default_rng(1)
    signal, now = random.normal(size=3360), random.normal(size=2688)
    signal[:constant] = 0.1
    signal[random.random(3360) < 0.1], now[random.random(2688) < 0.1] = np.nan, np.nan
    for lag, found in zip(range(2, 673), sliding_sums(2, 672)(signal, now), strict=True):
        past = signal[672 - lag :][:2688]
        both = ~np.isnan(past) & ~np.isnan(now)
        x, y = past[both], now[both]
        assert found[:6] == pytest.approx([len(x), x.sum(), y.sum(), x @ x, y @ y, x @ y], abs=1e-9)
        assert (found[6] < found[7], found[8] < found[9]) == (x.min() < x.max(), True)
