"""Streaming jobs: the final tables equal the batch results, also when files arrive
split, late and repeated, and when the stream is restarted."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from gridsight.plans import timeline as tl
from gridsight.plans.ingest import INGEST_BALANCE_QUARTERS_SQL
from gridsight.sources import store, tables
from gridsight.streaming import balance, frequency, indicator
from tests.compare import assert_frames_match, duck


def split_into_files(src: str, n: int, repeat_first: bool = True) -> str:
    """Write a table as ``n`` consecutive files (plus a repeat of the first) in stored order."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    t = pq.read_table(src)
    step = -(-t.num_rows // n)
    for i in range(n):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    if repeat_first:
        pq.write_table(t.slice(0, step), os.path.join(folder, f"part-{n:03d}.parquet"))
    return folder


def test_balance_stream_equals_batch(spark, odd_dir):
    src = split_into_files(os.path.join(odd_dir, "balance_quarters.parquet"), 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    balance.stream_balance(spark, src, f"{out}/t", f"{out}/p")
    got = store.read_table(spark, f"{out}/t").select(*[f.name for f in tables.S.BALANCE_SCHEMA.fields])
    assert_frames_match(got, duck(odd_dir, INGEST_BALANCE_QUARTERS_SQL), ["area_id", "ts"])


def test_indicator_stream_equals_batch(spark, odd_dir):
    src = split_into_files(os.path.join(odd_dir, "indicator_minutes.parquet"), 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    zones = tables.area_zones(spark, odd_dir)
    indicator.stream_indicator_features(spark, src, zones, f"{out}/f", f"{out}/p")
    got = store.read_table(spark, f"{out}/f", drop=("day", "_version")).select("area_id", "ts", "indicator")
    assert_frames_match(got, duck(odd_dir, tl.INDICATOR_FEATURES_SQL), ["area_id", "ts"])


def test_registered_stream_jobs_run_on_single_file_tables(spark, small_dir):
    from gridsight.streaming.balance import balance_stream_upsert_job

    assert balance_stream_upsert_job(spark, small_dir).count() > 0


def test_indicator_stream_out_of_order_batches_equal_batch(spark):
    import datetime as dt

    import pyarrow as pa

    from gridsight.operators.resample import indicator_features
    from gridsight.schema import INDICATOR_SCHEMA

    d = dt.datetime
    batches = [
        [(1, d(2022, 10, 4, 10, 0), 3.0), (1, d(2022, 10, 4, 22, 0), 9.0)],  # 22:00 UTC is local midnight: outside at first
        [(1, d(2022, 10, 2, 22, 3), 2.0), (1, d(2022, 10, 3, 7, 1), None)],  # an earlier day arrives later
        [(1, d(2022, 10, 5, 12, 0), 1.0), (1, d(2022, 10, 3, 7, 1), 4.0), (1, d(2022, 10, 4, 10, 0), 3.0)],  # conflict and repeat
    ]
    src = tempfile.mkdtemp(prefix="stream-src-")
    for i, rows in enumerate(batches):
        t = pa.table({"area_id": [r[0] for r in rows], "ts": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")), "indicator": [r[2] for r in rows]})
        pq.write_table(t, os.path.join(src, f"part-{i:03d}.parquet"))
    zones = spark.createDataFrame([(1, "Europe/Zurich")], "area_id long, tz string")
    out = tempfile.mkdtemp(prefix="stream-out-")
    indicator.stream_indicator_features(spark, src, zones, f"{out}/f", f"{out}/p")
    got = store.read_table(spark, f"{out}/f", drop=("day", "_version")).select("area_id", "ts", "indicator")
    everything = spark.createDataFrame([r for b in batches for r in b], INDICATOR_SCHEMA)
    exp = indicator_features(everything, zones)
    assert got.count() == exp.count() == 3 * 96  # local days 3, 4 and 5 October
    assert got.exceptAll(exp).count() == 0


def test_balance_stream_restart_neither_loses_nor_repeats(spark, odd_dir):
    src = split_into_files(os.path.join(odd_dir, "balance_quarters.parquet"), 4)
    names = sorted(os.listdir(src))
    watched = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    for name in names[:2]:
        os.symlink(os.path.join(src, name), os.path.join(watched, name))
    balance.stream_balance(spark, watched, f"{out}/t", f"{out}/p")
    for name in names[2:]:
        os.symlink(os.path.join(src, name), os.path.join(watched, name))
    balance.stream_balance(spark, watched, f"{out}/t", f"{out}/p")
    balance.stream_balance(spark, watched, f"{out}/t", f"{out}/p")  # nothing new: no change
    got = store.read_table(spark, f"{out}/t").select(*[f.name for f in tables.S.BALANCE_SCHEMA.fields])
    assert_frames_match(got, duck(odd_dir, INGEST_BALANCE_QUARTERS_SQL), ["area_id", "ts"])


@pytest.mark.parametrize(
    "module, job, table, stored",
    [
        (balance, "balance_stream_upsert_job", "balance_quarters", "table"),
        (frequency, "frequency_stream_bucket_stats_job", "freq_samples", "stats"),
        (indicator, "indicator_stream_features_job", "indicator_minutes", "features"),
    ],
)
def test_a_backlog_of_files_costs_one_merge(spark, small_dir, tmp_path, monkeypatch, module, job, table, stored):
    backlog = tmp_path / "tables"
    backlog.mkdir()
    for name in os.listdir(small_dir):
        os.symlink(split_into_files(f"{small_dir}/{name}", 4) if name == f"{table}.parquet" else f"{small_dir}/{name}", backlog / name)
    monkeypatch.setattr(module, "new_output_dir", lambda *_: str(tmp_path / "out"))
    got = getattr(module, job)(spark, str(backlog))
    assert len(list((tmp_path / "out" / stored).iterdir())) == 1
    monkeypatch.setattr(module, "new_output_dir", lambda *_: str(tmp_path / "whole"))
    whole = getattr(module, job)(spark, small_dir)
    assert_frames_match(got, whole.toPandas(), ["area_id", "ts"])
