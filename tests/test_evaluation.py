import pytest

from gridsight.plans import evaluation as ev
from tests.compare import assert_frames_match, duck

CASES = [
    (ev.regression_metrics_job, ev.REGRESSION_METRICS_SQL, ["area_id"]),
    (ev.fold_rmse_job, ev.FOLD_RMSE_SQL, ["candidate", "fold"]),
    (ev.cv_score_summary_job, ev.CV_SCORE_SUMMARY_SQL, ["candidate"]),
    (ev.rank_candidates_job, ev.RANK_CANDIDATES_SQL, ["candidate"]),
    (ev.zero_baseline_job, ev.ZERO_BASELINE_SQL, None),
    (ev.mean_baseline_job, ev.MEAN_BASELINE_SQL, None),
    (ev.forecast_error_by_horizon_job, ev.FORECAST_ERROR_BY_HORIZON_SQL, ["area_id", "horizon"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql, keys):
    assert_frames_match(job(spark, odd_dir), duck(odd_dir, sql), keys)


def test_top_candidates_match_ranks(spark, odd_dir):
    got = ev.top_candidates_job(spark, odd_dir).collect()
    exp = duck(odd_dir, ev.TOP_CANDIDATES_SQL)
    assert [(r["rank"], r["candidate"]) for r in got] == list(zip(exp["rank"], exp["candidate"]))
    for r in got:
        assert r["params"] == {"lag": f"imbalance_delayed_{r['candidate']}"}
