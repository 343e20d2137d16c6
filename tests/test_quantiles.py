"""Exact quantiles, including groups resolved by distributed selection, against NumPy."""

import numpy as np
import pytest

from gridsight.operators.quantiles import exact_quantiles


def make_rows(rng):
    rows = []
    hot = np.concatenate([np.zeros(700), rng.normal(0, 0.05, 2000), rng.exponential(1.0, 300) * 1e3, [1e9, -1e9]])
    rows += [(1, 0, float(v)) for v in hot]
    rows += [(1, 0, None)] * 50  # nulls inside the hot group are skipped
    rows += [(2, 0, float(v)) for v in rng.integers(0, 5, 40)]  # small group with ties
    rows += [(3, 0, None), (3, 0, None)]  # all null: quantiles are null
    rows += [(4, 0, 7.5)]  # one value
    return rows


def numpy_q(values, p):
    vals = [v for v in values if v is not None]
    return None if not vals else float(np.quantile(np.array(vals), p, method="linear"))


@pytest.mark.parametrize("bins", [16, 1024])
def test_selection_equals_numpy(spark, bins):
    rng = np.random.default_rng(7)
    rows = make_rows(rng)
    df = spark.createDataFrame(rows, "area_id long, bucket long, v double")
    got = exact_quantiles(df, ["area_id", "bucket"], "v", [0.2, 0.8, 0.5], ["q20", "q80", "q50"], limit=100, bins=bins)
    got = {r["area_id"]: (r["q20"], r["q80"], r["q50"]) for r in got.collect()}
    assert set(got) == {1, 2, 3, 4}
    for area in got:
        vals = [v for a, _, v in rows if a == area]
        for i, p in enumerate([0.2, 0.8, 0.5]):
            exp = numpy_q(vals, p)
            if exp is None:
                assert got[area][i] is None
            else:
                assert got[area][i] == pytest.approx(exp, rel=1e-12, abs=1e-12)


def test_many_hot_groups(spark):
    rng = np.random.default_rng(3)
    rows = [(g, 0, float(v)) for g in range(40) for v in rng.normal(0, 1, 150)]
    df = spark.createDataFrame(rows, "area_id long, bucket long, v double")
    got = exact_quantiles(df, ["area_id", "bucket"], "v", [0.2, 0.8], ["q20", "q80"], limit=100).collect()
    assert len(got) == 40
    for r in got:
        vals = [v for g, _, v in rows if g == r["area_id"]]
        assert [r["q20"], r["q80"]] == pytest.approx(np.quantile(vals, [0.2, 0.8]).tolist(), rel=1e-12)
