import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gridsight.plans import ingest
from gridsight.schema import BALANCE_MEASURES, BALANCE_SCHEMA
from gridsight.sources import store
from tests.compare import assert_frames_match, duck


def test_balance_ingest_matches_reference_sql(spark, odd_dir):
    assert_frames_match(ingest.ingest_balance_quarters_job(spark, odd_dir), duck(odd_dir, ingest.INGEST_BALANCE_QUARTERS_SQL), ["area_id", "ts"])


def test_frequency_ingest_matches_reference_sql(spark, odd_dir):
    assert_frames_match(ingest.ingest_freq_samples_job(spark, odd_dir), duck(odd_dir, ingest.INGEST_FREQ_SAMPLES_SQL))


def test_indicator_ingest_matches_reference_sql(spark, odd_dir):
    assert_frames_match(ingest.ingest_indicator_minutes_job(spark, odd_dir), duck(odd_dir, ingest.INGEST_INDICATOR_MINUTES_SQL), ["area_id", "ts"])


def _row(area, ts, pub, imbalance):
    values = {m: 1.0 for m in BALANCE_MEASURES}
    values["imbalance"] = imbalance
    return (area, ts, pub, *[values[m] for m in BALANCE_MEASURES])


def test_balance_merge_is_idempotent_and_latest_wins(spark):
    t0 = dt.datetime(2022, 10, 30, 1, 0)
    p1, p2 = dt.datetime(2022, 10, 30, 2, 0), dt.datetime(2022, 10, 31, 2, 0)
    first = spark.createDataFrame([_row(1, t0, p1, 5.0), _row(1, t0, p1, 5.0), _row(2, t0, p1, float("nan"))], BALANCE_SCHEMA)
    revision = spark.createDataFrame([_row(1, t0, p2, 7.0)], BALANCE_SCHEMA)
    null_key = spark.createDataFrame([_row(None, t0, p1, 1.0)], BALANCE_SCHEMA)
    target = tempfile.mkdtemp(prefix="ingest-") + "/balance"
    ingest.ingest_balance(spark, first.unionByName(null_key), target)
    ingest.ingest_balance(spark, revision, target)
    ingest.ingest_balance(spark, first, target)  # an older delivery arriving again changes nothing
    got = {(r["area_id"]): r["imbalance"] for r in store.read_table(spark, target).collect()}
    assert got == {1: 7.0, 2: None}
    assert store.read_table(spark, target + "_quarantine").count() == 1


def test_indicator_quarantine_reasons(spark):
    from gridsight.schema import INDICATOR_SCHEMA

    base = dt.datetime(2022, 10, 3, 0, 0)
    rows = [
        (1, base, 1.0),
        (1, base, 1.0),  # exact repeat: counts once
        (1, base + dt.timedelta(minutes=1), 2.0),
        (1, base + dt.timedelta(minutes=1), 3.0),  # conflicting minute
        (1, base + dt.timedelta(seconds=150), 4.0),  # off the minute
    ]
    target = tempfile.mkdtemp(prefix="ingest-") + "/indicator"
    ingest.ingest_indicator(spark, spark.createDataFrame(rows, INDICATOR_SCHEMA), target)
    clean = store.read_table(spark, target).collect()
    assert [(r["ts"], r["indicator"]) for r in clean] == [(base, 1.0)]
    q = store.read_table(spark, target + "_quarantine").groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in q} == {"duplicate_minute": 2, "off_minute": 1}


def test_reingesting_the_same_deliveries_changes_nothing(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="ingest-") + "/freq"
    delivery = spark.read.parquet(f"{odd_dir}/freq_samples.parquet")
    ingest.ingest_frequency(spark, delivery, target)
    first = store.read_table(spark, target).count()
    ingest.ingest_frequency(spark, delivery, target)
    assert store.read_table(spark, target).count() == first
    assert_frames_match(store.read_table(spark, target), duck(odd_dir, ingest.INGEST_FREQ_SAMPLES_SQL))


MINUTE = dt.datetime(2022, 10, 3, 0, 0)


def _deliver(spark, target, *rows):
    from gridsight.schema import INDICATOR_SCHEMA

    ingest.ingest_indicator(spark, spark.createDataFrame(list(rows), INDICATOR_SCHEMA), target)
    return [(r["ts"], r["indicator"]) for r in store.read_table(spark, target).collect()]


def test_a_minute_in_conflict_stays_out(spark):
    target = tempfile.mkdtemp(prefix="ingest-") + "/indicator"
    assert _deliver(spark, target, (1, MINUTE, 1.0)) == [(MINUTE, 1.0)]
    assert _deliver(spark, target, (1, MINUTE, 2.0)) == []  # the day has no row left
    assert _deliver(spark, target, (1, MINUTE, 1.0)) == []  # the first value comes again


def test_an_empty_delivery_makes_an_empty_table(spark):
    target = tempfile.mkdtemp(prefix="ingest-") + "/indicator"
    assert _deliver(spark, target) == []
    assert _deliver(spark, target, (1, MINUTE, 1.0)) == [(MINUTE, 1.0)]


def test_a_stop_while_writing_leaves_the_table_as_it_was(spark):
    target = tempfile.mkdtemp(prefix="ingest-") + "/indicator"
    _deliver(spark, target, (1, MINUTE, 1.0))
    row = store.with_day(spark.createDataFrame([(1, MINUTE, 5.0)], "area_id long, ts timestamp, indicator double"))
    broken = F.when(F.col("indicator") == 5, F.raise_error(F.lit("stopped"))).otherwise(F.col("indicator")).cast("double")
    with pytest.raises(Exception, match="stopped"):
        store.merge_into(spark, target, row, lambda rows: rows.withColumn("indicator", broken))
    assert [r["indicator"] for r in store.read_table(spark, target).collect()] == [1.0]
    store.merge_into(spark, target, row, store.distinct_rows)
    assert sorted(r["indicator"] for r in store.read_table(spark, target).collect()) == [1.0, 5.0]
