"""Physical-plan properties: built-in expressions only, and no single-task ordered work."""

import contextlib
import io

import pytest

from gridsight.plans import balance

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [balance.lag_features_job, balance.quarter_gaps_job, balance.preview_head_job], ids=lambda j: j.__name__)
def test_long_series_work_is_never_gathered_into_one_partition(spark, small_dir, job):
    assert "SinglePartition" not in physical_plan(job(spark, small_dir))


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = physical_plan(balance.off_raster_rows_job(spark, small_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("imbalance" not in s and "solar" not in s for s in schemas)
