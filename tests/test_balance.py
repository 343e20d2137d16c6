import pytest

from gridsight.plans import balance as bl
from tests.compare import assert_frames_match, duck

CASES = [
    (bl.sum_components_job, bl.SUM_COMPONENTS_SQL, ["area_id", "ts"]),
    (bl.lag_features_job, bl.LAG_FEATURES_SQL, ["area_id", "ts"]),
    (bl.seasonal_profile_job, bl.SEASONAL_PROFILE_SQL, ["area_id", "hour", "minute"]),
    (bl.profile_join_job, bl.PROFILE_JOIN_SQL, ["area_id", "ts"]),
    (bl.seasonal_normalize_job, bl.SEASONAL_NORMALIZE_SQL, ["area_id", "ts"]),
    (bl.seasonal_normalize_chain_job, bl.SEASONAL_NORMALIZE_CHAIN_SQL, ["area_id", "ts"]),
    (bl.normalize_with_train_profile_job, bl.NORMALIZE_WITH_TRAIN_PROFILE_SQL, ["area_id", "ts"]),
    (bl.impute_mean_job, bl.IMPUTE_MEAN_SQL, ["area_id", "ts"]),
    (bl.impute_with_train_means_job, bl.IMPUTE_WITH_TRAIN_MEANS_SQL, ["area_id", "ts"]),
    (bl.train_test_split_job, bl.TRAIN_TEST_SPLIT_SQL, ["area_id", "ts"]),
    (bl.contiguous_folds_job, bl.CONTIGUOUS_FOLDS_SQL, ["area_id", "ts"]),
    (bl.preview_head_job, bl.PREVIEW_HEAD_SQL, ["area_id", "position"]),
    (bl.off_raster_rows_job, bl.OFF_RASTER_ROWS_SQL, ["area_id", "ts"]),
    (bl.quarter_gaps_job, bl.QUARTER_GAPS_SQL, ["area_id", "gap_start"]),
    (bl.imbalance_revisions_job, bl.IMBALANCE_REVISIONS_SQL, ["area_id", "ts"]),
    (bl.measure_null_audit_job, bl.MEASURE_NULL_AUDIT_SQL, ["area_id", "measure"]),
    (bl.duplicate_minute_check_job, bl.DUPLICATE_MINUTE_CHECK_SQL, ["area_id", "ts"]),
    (bl.imbalance_by_local_hour_job, bl.IMBALANCE_BY_LOCAL_HOUR_SQL, ["area_id", "hour"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql, keys):
    assert_frames_match(job(spark, odd_dir), duck(odd_dir, sql), keys)
