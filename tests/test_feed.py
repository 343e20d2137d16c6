"""CSV feed parsing checked against a line-by-line Python parser built on the csv module."""

import csv
import datetime as dt
import os
import re

import pandas as pd
import pytest

from gridsight.plans import feeds
from gridsight.schema import FEED_SCHEMA
from gridsight.sources.feed import KIND_COLUMNS

TS_LOCAL = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}$")
TS_UTC = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$")
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def parse_ts(s):
    s = s.strip()
    if not (TS_LOCAL.match(s) or TS_UTC.match(s)):
        return None
    try:
        t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def reference_parse(feed: pd.DataFrame, kind: str):
    cols = KIND_COLUMNS[kind]
    lines = feed[feed.kind == kind]
    latest = lines.sort_values(["landed_at", "file_id"]).groupby("file_name").tail(1)[["file_id"]]
    lines = lines[lines.file_id.isin(latest.file_id)]
    rows, rejects = [], []
    for _, f in lines.groupby("file_id"):
        f = f.sort_values("line_no")
        texts = {}
        for r in f.itertuples():
            t = r.text[:-1] if r.text.endswith("\r") else r.text
            if r.line_no == 1 and t.startswith("﻿"):
                t = t[1:]
            texts[r.line_no] = (t, r)
        if 1 not in texts or [x.strip() for x in next(csv.reader([texts[1][0]]))] != cols:
            continue
        for no, (t, r) in texts.items():
            if no == 1 or t == "":
                continue
            fields = next(csv.reader([t]))
            if len(fields) != len(cols):
                rejects.append((r.file_name, no, kind, "field_count", r.text))
                continue
            ts = parse_ts(fields[0])
            if ts is None:
                rejects.append((r.file_name, no, kind, "bad_timestamp", r.text))
                continue
            vals = []
            bad = False
            for v in fields[1:]:
                v = v.strip()
                if v in ("", "NaN"):
                    vals.append(None)
                elif NUMBER.match(v):
                    vals.append(float(v))
                else:
                    bad = True
            if bad:
                rejects.append((r.file_name, no, kind, "bad_number", r.text))
                continue
            rows.append((r.area_code, r.file_name, no, ts, *vals))
    return (
        pd.DataFrame(rows, columns=["area_code", "file_name", "line_no", *cols]),
        pd.DataFrame(rejects, columns=["file_name", "line_no", "kind", "reason", "text"]),
    )


@pytest.fixture(scope="module")
def feed_pd(mid_dir):
    return pd.read_parquet(os.path.join(mid_dir, "feed_lines.parquet"))


@pytest.mark.parametrize("kind,job", [("main", feeds.csv_main_rows_job), ("frequency", feeds.csv_frequency_rows_job), ("indicator", feeds.csv_indicator_rows_job)])
def test_typed_rows_match_line_parser(spark, mid_dir, feed_pd, kind, job):
    exp, _ = reference_parse(feed_pd, kind)
    got = job(spark, mid_dir).toPandas().sort_values(["file_name", "line_no"]).reset_index(drop=True)
    exp = exp.sort_values(["file_name", "line_no"]).reset_index(drop=True)
    assert len(got) == len(exp) and len(got) > 0
    assert list(got.columns) == list(exp.columns)
    assert (got.line_no.to_numpy() == exp.line_no.to_numpy()).all()
    assert (pd.to_datetime(got.ts).to_numpy() == pd.to_datetime(exp.ts).to_numpy()).all()
    for c in KIND_COLUMNS[kind][1:]:
        pd.testing.assert_series_equal(got[c].astype(float), exp[c].astype(float), check_names=False)


def test_rejects_match_line_parser(spark, mid_dir, feed_pd):
    exp = pd.concat([reference_parse(feed_pd, k)[1] for k in KIND_COLUMNS]).sort_values(["file_name", "line_no"]).reset_index(drop=True)
    got = feeds.csv_rejects_job(spark, mid_dir).toPandas().sort_values(["file_name", "line_no"]).reset_index(drop=True)
    assert len(exp) > 0
    pd.testing.assert_frame_equal(got, exp, check_dtype=False)


def test_schema_inference_names_columns_from_header(spark, small_dir):
    df = feeds.csv_schema_inference_job(spark, small_dir, "frequency")
    assert df.columns[:2] == ["ts", "va"]
    assert df.count() > 0


def test_csv_feature_table_has_one_row_per_main_key(spark, small_dir):
    t = feeds.csv_feature_table_job(spark, small_dir)
    assert "day_ahead_price" not in t.columns and len(t.columns) == 53
    n = t.count()
    assert n == t.select("area_id", "ts").distinct().count() and n > 0


def test_csv_files_read_with_declared_schema(spark, tmp_path):
    from gridsight.sources.csv_files import read_csv_kind

    # made up for the test: two small frequency files, one with a junk value
    (tmp_path / "a.csv").write_text("ts,va\n2022-10-30 02:15:00+01:00,50.01\n2022-10-30T01:16:00Z, 49.99 \n")
    (tmp_path / "b.csv").write_text("ts,va\n2022-10-30 02:20:00+02:00,n/a\n")
    rows = sorted(read_csv_kind(spark, str(tmp_path), "frequency").collect(), key=lambda r: r["ts"])
    import datetime as dt

    assert [r["ts"] for r in rows] == [dt.datetime(2022, 10, 30, 0, 20), dt.datetime(2022, 10, 30, 1, 15), dt.datetime(2022, 10, 30, 1, 16)]
    assert [r["va"] for r in rows] == [None, 50.01, 49.99]


def test_nanosecond_timestamps_are_read_as_instants(spark):
    from gridsight.schema import INDICATOR_SCHEMA
    from gridsight.sources.tables import validate

    df = spark.createDataFrame([(1, 1_664_755_200_000_000_000, 1.0)], "area_id long, ts long, indicator double")
    import datetime as dt

    assert validate(df, INDICATOR_SCHEMA, "indicator").first()["ts"] == dt.datetime(2022, 10, 3, 0, 0)


def test_quotes_count_as_csv_has_them(spark):
    from pyspark.sql import functions as F

    from gridsight.sources.feed import field_count

    # made up for the test: a very long quoted field, a quote inside a plain field, doubled and open quotes
    lines = ['a,"' + "x," * 50_000 + '",b', '12"3,5', '"a""b,c",d', '"open,1,2', "", 'a,"",b']
    got = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string").select("i", field_count(F.col("t")).alias("n")).collect()
    assert {r["i"]: r["n"] for r in got} == {i: len(next(csv.reader([t]), [""])) or 1 for i, t in enumerate(lines)}


def test_schema_inference_keeps_all_columns_after_a_junk_first_line(spark, tmp_path):
    # made up for the test: the first data line of the delivery has one field only
    texts = ["ts,va", "junk", "2022-10-30T01:16:00Z,49.99"]
    landed = dt.datetime(2022, 10, 31)
    rows = [(1, "A", "frequency", "f.csv", i + 1, t, landed) for i, t in enumerate(texts)]
    schema = "file_id long, area_code string, kind string, file_name string, line_no int, text string, landed_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "feed_lines.parquet"))
    df = feeds.csv_schema_inference_job(spark, str(tmp_path), "frequency")
    assert df.columns == ["ts", "va"] and [r["va"] for r in df.collect()] == [49.99]


def test_of_deliveries_landed_together_the_last_file_counts(spark, tmp_path):
    names = feeds.feed.KIND_COLUMNS["main"]
    # made up for the test: a.csv has the greater values
    texts = {"a.csv": 9, "b.csv": 1}
    lines = [
        (i, "X", "main", name, n, text, dt.datetime(2024, 1, 2))
        for i, (name, value) in enumerate(texts.items())
        for n, text in [(1, ",".join(names)), (2, ",".join(["2024-01-01T00:00:00Z", *[str(value)] * (len(names) - 1)]))]
    ]
    spark.createDataFrame(lines, FEED_SCHEMA).write.parquet(str(tmp_path / "feed_lines.parquet"))
    spark.createDataFrame([("X", 1, "DE", "UTC")], "area_code string, area_id long, country string, tz string").write.parquet(str(tmp_path / "grid_areas.parquet"))
    assert feeds.csv_inputs(spark, str(tmp_path))[0].first().solar == 1.0
