import pytest

from gridsight.plans import timeline as tl
from tests.compare import assert_frames_match, duck

CASES = [
    (tl.convert_zone_job, tl.CONVERT_ZONE_SQL, ["area_id", "ts"]),
    (tl.day_floor_ceil_job, tl.DAY_FLOOR_CEIL_SQL, ["area_id"]),
    (tl.time_spine_job, tl.TIME_SPINE_SQL, ["area_id", "ts"]),
    (tl.densify_indicator_job, tl.DENSIFY_INDICATOR_SQL, ["area_id", "ts"]),
    (tl.indicator_features_job, tl.INDICATOR_FEATURES_SQL, ["area_id", "ts"]),
    (tl.temporal_encoding_job, tl.TEMPORAL_ENCODING_SQL, ["area_id", "ts"]),
    (tl.calendar_keys_job, tl.CALENDAR_KEYS_SQL, ["area_id", "ts"]),
    (tl.holiday_flag_job, tl.HOLIDAY_FLAG_SQL, ["area_id", "ts"]),
    (tl.holiday_flag_by_country_job, tl.HOLIDAY_FLAG_BY_COUNTRY_SQL, ["area_id", "ts"]),
    (tl.time_extent_job, tl.TIME_EXTENT_SQL, ["source", "area_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql, keys):
    assert_frames_match(job(spark, odd_dir), duck(odd_dir, sql), keys)
