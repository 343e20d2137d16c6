"""Time-axis jobs: local wall time, day extents, minute spines, the indicator feature and
calendar features of the current balance rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.functions.clock import local_ntz, utc_offset_minutes
from gridsight.operators import calendar, resample
from gridsight.operators.joins import area_count, attach_zone, checked_broadcast
from gridsight.plans.common import current_rows, frequency, indicator, zones
from gridsight.session import use_utc
from gridsight.sources import tables


def convert_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current balance instant as wall-clock time in its area's zone, with the UTC offset."""
    cur = attach_zone(current_rows(spark, tables_dir, []).select("area_id", "ts"), zones(spark, tables_dir))
    return cur.select(
        "area_id", "ts", local_ntz("ts", "tz").alias("local_ts"), utc_offset_minutes("ts", "tz").alias("utc_offset_minutes")
    )


def day_floor_ceil_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, the indicator's extent rounded out to whole local days."""
    ext = resample.day_extent(indicator(spark, tables_dir), zones(spark, tables_dir))
    return ext.select("area_id", "first_ts", "last_ts", "spine_start", "spine_end", "n_minutes")


def time_spine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minute of the local days covered by each area's indicator rows."""
    ext = resample.day_extent(indicator(spark, tables_dir), zones(spark, tables_dir))
    return resample.minute_spine(ext)


def densify_indicator_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute indicator on its full minute spine, absent or conflicting minutes as 0."""
    ind, z = indicator(spark, tables_dir), zones(spark, tables_dir)
    ext = resample.day_extent(ind, z)
    return resample.densify(ind, ext, area_count(z))


def indicator_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-hour indicator: mean of the densified minutes 0 to 5 of each bucket."""
    return resample.indicator_features(indicator(spark, tables_dir), zones(spark, tables_dir))


def temporal_encoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local hour, minute and weekday (Monday 0) of each current balance row."""
    cur = attach_zone(current_rows(spark, tables_dir, []).select("area_id", "ts"), zones(spark, tables_dir))
    return calendar.temporal_encoding(cur).select("area_id", "ts", "hour", "minute", "dayofweek")


def calendar_keys_job(spark: SparkSession, tables_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Named local calendar fields of each current balance row (default: all of them)."""
    cur = attach_zone(current_rows(spark, tables_dir, []).select("area_id", "ts"), zones(spark, tables_dir))
    return calendar.calendar_keys(cur, fields).drop("tz")


def holiday_flag_job(spark: SparkSession, tables_dir: str, dates: list[dt.date] | None = None) -> DataFrame:
    """holiday = 1 on weekends and on the given local dates (default: the model's fixed list)."""
    cur = attach_zone(current_rows(spark, tables_dir, []).select("area_id", "ts"), zones(spark, tables_dir))
    return calendar.holiday_flag(cur, dates).select("area_id", "ts", "holiday")


def holiday_flag_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """holiday = 1 on weekends and on the public holidays of the area's country."""
    use_utc(spark)
    areas = checked_broadcast(tables.read_areas(spark, tables_dir).select("area_id", "tz", "country"))
    cur = current_rows(spark, tables_dir, []).select("area_id", "ts").join(areas, "area_id")
    return calendar.holiday_flag_by_country(cur, tables.read_holidays(spark, tables_dir)).select("area_id", "ts", "holiday")


def time_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last instant and stored row count per area in each of the three inputs."""
    use_utc(spark)
    parts = [
        ("balance", tables.read_balance(spark, tables_dir)),
        ("frequency", frequency(spark, tables_dir)),
        ("indicator", indicator(spark, tables_dir)),
    ]
    out = None
    for name, df in parts:
        ext = resample.time_extent(df.select("area_id", "ts")).select(F.lit(name).alias("source"), "*")
        out = ext if out is None else out.unionByName(ext)
    return out


# Reference SQL (DuckDB).  Instants come back as naive UTC timestamps.

def _current_cte(name: str = "cur") -> str:
    measures = (
        "wind_offshore wind_onshore forecast_wind_offshore forecast_wind_onshore solar consumption_actual "
        "prl_up prl_down afrr_up afrr_down mfrr_up mfrr_down imbalance day_ahead_price"
    ).split()
    cleaned = ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in measures)
    return f"""{name} AS (
  SELECT * FROM (SELECT DISTINCT area_id, ts, published_at, {cleaned} FROM balance_quarters)
  QUALIFY row_number() OVER (PARTITION BY area_id, ts ORDER BY published_at DESC) = 1)"""


CURRENT_ROWS_CTE = _current_cte()

CONVERT_ZONE_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT c.area_id, timezone('UTC', c.ts) AS ts, timezone(a.tz, c.ts) AS local_ts,
       CAST((epoch_us(timezone(a.tz, c.ts)) - epoch_us(c.ts)) // 60000000 AS INTEGER) AS utc_offset_minutes
FROM cur c JOIN grid_areas a USING (area_id)
"""

_EXTENT_CTE = """
ext AS (
  SELECT i.area_id, a.tz, min(i.ts) AS first_ts, max(i.ts) AS last_ts
  FROM indicator_minutes i JOIN grid_areas a USING (area_id) GROUP BY i.area_id, a.tz),
sp AS (
  SELECT area_id, tz, first_ts, last_ts,
         timezone(tz, date_trunc('day', timezone(tz, first_ts))) AS spine_start,
         CASE WHEN timezone(tz, last_ts) = date_trunc('day', timezone(tz, last_ts)) THEN last_ts
              ELSE timezone(tz, date_trunc('day', timezone(tz, last_ts)) + INTERVAL 1 DAY) END AS spine_end
  FROM ext)"""

DAY_FLOOR_CEIL_SQL = f"""
WITH {_EXTENT_CTE}
SELECT area_id, timezone('UTC', first_ts) AS first_ts, timezone('UTC', last_ts) AS last_ts,
       timezone('UTC', spine_start) AS spine_start, timezone('UTC', spine_end) AS spine_end,
       (epoch_us(spine_end) - epoch_us(spine_start)) // 60000000 AS n_minutes
FROM sp
"""

_SPINE_CTE = _EXTENT_CTE + """,
spine AS (
  SELECT area_id, unnest(generate_series(timezone('UTC', spine_start), timezone('UTC', spine_end) - INTERVAL 1 MINUTE,
                                         INTERVAL 1 MINUTE)) AS ts
  FROM sp WHERE spine_end > spine_start)"""

TIME_SPINE_SQL = f"""
WITH {_SPINE_CTE}
SELECT area_id, ts FROM spine
"""

_DENSE_CTE = _SPINE_CTE + """,
vals AS (
  SELECT i.area_id, timezone('UTC', i.ts) AS ts,
         CASE WHEN count(DISTINCT coalesce(CAST(CASE WHEN isnan(i.indicator) THEN NULL ELSE i.indicator END AS VARCHAR), 'null')) = 1
              THEN coalesce(max(CASE WHEN isnan(i.indicator) THEN NULL ELSE i.indicator END), 0) ELSE 0 END AS indicator
  FROM indicator_minutes i
  WHERE epoch_us(i.ts) % 60000000 = 0
  GROUP BY i.area_id, i.ts),
dense AS (
  SELECT s.area_id, s.ts, coalesce(v.indicator, 0.0) AS indicator
  FROM spine s LEFT JOIN vals v ON v.area_id = s.area_id AND v.ts = s.ts)"""

DENSIFY_INDICATOR_SQL = f"""
WITH {_DENSE_CTE}
SELECT area_id, ts, indicator FROM dense
"""

INDICATOR_FEATURES_SQL = f"""
WITH {_DENSE_CTE},
b AS (SELECT area_id, make_timestamp(epoch_us(ts) - epoch_us(ts) % 900000000) AS bucket, ts, indicator FROM dense)
SELECT area_id, bucket AS ts, avg(indicator) FILTER (WHERE epoch_us(ts) - epoch_us(bucket) <= 300000000) AS indicator
FROM b GROUP BY area_id, bucket
"""

TEMPORAL_ENCODING_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT c.area_id, timezone('UTC', c.ts) AS ts, CAST(hour(timezone(a.tz, c.ts)) AS INTEGER) AS hour,
       CAST(minute(timezone(a.tz, c.ts)) AS INTEGER) AS minute,
       CAST(isodow(timezone(a.tz, c.ts)) - 1 AS INTEGER) AS dayofweek
FROM cur c JOIN grid_areas a USING (area_id)
"""

CALENDAR_KEYS_SQL = f"""
WITH {CURRENT_ROWS_CTE},
l AS (SELECT c.area_id, c.ts, timezone(a.tz, c.ts) AS w FROM cur c JOIN grid_areas a USING (area_id))
SELECT area_id, timezone('UTC', ts) AS ts, CAST(minute(w) AS INTEGER) AS minute, CAST(hour(w) AS INTEGER) AS hour,
       CAST(isodow(w) - 1 AS INTEGER) AS weekday, CAST(day(w) AS INTEGER) AS day,
       CAST(dayofyear(w) AS INTEGER) AS dayofyear, CAST(month(w) AS INTEGER) AS month,
       CAST(quarter(w) AS INTEGER) AS quarter, CAST(year(w) AS INTEGER) AS year, CAST(w AS DATE) AS local_date
FROM l
"""

HOLIDAY_FLAG_SQL = f"""
WITH {CURRENT_ROWS_CTE},
l AS (SELECT c.area_id, c.ts, timezone(a.tz, c.ts) AS w FROM cur c JOIN grid_areas a USING (area_id))
SELECT area_id, timezone('UTC', ts) AS ts,
       CAST(CASE WHEN CAST(w AS DATE) IN (DATE '2022-10-03', DATE '2022-12-25', DATE '2022-12-26', DATE '2023-01-01')
                   OR isodow(w) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS holiday
FROM l
"""

HOLIDAY_FLAG_BY_COUNTRY_SQL = f"""
WITH {CURRENT_ROWS_CTE},
l AS (SELECT c.area_id, c.ts, a.country, CAST(timezone(a.tz, c.ts) AS DATE) AS d
      FROM cur c JOIN grid_areas a USING (area_id))
SELECT area_id, timezone('UTC', ts) AS ts,
       CAST(CASE WHEN isodow(d) >= 6 OR EXISTS (SELECT 1 FROM public_holidays h WHERE h.country = l.country AND h.holiday_date = l.d)
            THEN 1 ELSE 0 END AS INTEGER) AS holiday
FROM l
"""

TIME_EXTENT_SQL = """
SELECT 'balance' AS source, area_id, timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts, count(*) AS n_rows
FROM balance_quarters GROUP BY area_id
UNION ALL
SELECT 'frequency', area_id, timezone('UTC', min(ts)), timezone('UTC', max(ts)), count(*) FROM freq_samples GROUP BY area_id
UNION ALL
SELECT 'indicator', area_id, timezone('UTC', min(ts)), timezone('UTC', max(ts)), count(*) FROM indicator_minutes GROUP BY area_id
"""
