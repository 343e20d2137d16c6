"""Jobs on the current balance rows: components, lags, seasonal profiles and
normalisation, imputation, the time split and folds, and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsight.operators import audit, impute, seasonal
from gridsight.operators.balance import lag_features, sum_components
from gridsight.operators.joins import area_count, attach_zone, bounded_broadcast
from gridsight.operators.ordering import contiguous_folds
from gridsight.operators.quantiles import exact_quantiles
from gridsight.functions.clock import local_wall
from gridsight.operators.split import label_split, take_split
from gridsight.plans.common import current_rows, cutoff, indicator, zones
from gridsight.plans.timeline import CURRENT_ROWS_CTE
from gridsight.schema import BALANCE_MEASURES, LAGGED_COLUMNS, lag_column_names
from gridsight.session import use_utc
from gridsight.sources import tables

# Measures divided by seasonal means: every measure but the label, in table order.
SCALED = [m for m in BALANCE_MEASURES if not seasonal.is_exempt(m)]


def n_areas(spark: SparkSession, tables_dir: str) -> int:
    """Number of areas: the proven bound of every per-area lookup joined back to rows."""
    return area_count(zones(spark, tables_dir))


def current_with_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attach_zone(current_rows(spark, tables_dir), zones(spark, tables_dir))


def split_rows(spark: SparkSession, tables_dir: str, split: str, measures: list[str] | None = None) -> DataFrame:
    """Current rows of one side of the common train/test cutoff ('train', 'test', 'all')."""
    return take_split(current_rows(spark, tables_dir, measures), cutoff(spark, tables_dir), split)


def sum_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total wind and total forecast wind per current row; a null part gives null."""
    parts = ["wind_offshore", "wind_onshore", "forecast_wind_offshore", "forecast_wind_onshore"]
    return sum_components(current_rows(spark, tables_dir, parts)).select("area_id", "ts", "wind", "forecast_wind")


def lag_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40 real-time lags (2 to 5 rows back per area) of each current row, with the label."""
    needed = ["wind_offshore", "wind_onshore", "forecast_wind_offshore", "forecast_wind_onshore"]
    needed += [c for c in LAGGED_COLUMNS if c != "wind"]
    lagged = lag_features(sum_components(current_rows(spark, tables_dir, needed)))
    return lagged.select("area_id", "ts", "imbalance", *lag_column_names())


def seasonal_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every measure per area and local (hour, minute)."""
    prof = seasonal.seasonal_profile(current_with_zone(spark, tables_dir), BALANCE_MEASURES, ["hour", "minute"])
    return prof.select("area_id", "hour", "minute", "n_rows", *BALANCE_MEASURES)


def profile_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current row with its area's seasonal means at the same local time of day."""
    cur = current_with_zone(spark, tables_dir)
    prof = seasonal.seasonal_profile(cur, BALANCE_MEASURES, ["hour", "minute"])
    keyed = cur.select("area_id", "ts", "tz").withColumns(seasonal.seasonal_key_columns(["hour", "minute"]))
    means = prof.select(
        "area_id", F.col("hour").alias("_k_hour"), F.col("minute").alias("_k_minute"),
        *[F.col(m).alias(f"mean_{m}") for m in BALANCE_MEASURES],
    )
    joined = keyed.join(bounded_broadcast(means, n_areas(spark, tables_dir) * 24 * 60), ["area_id", "_k_hour", "_k_minute"])
    return joined.select(
        "area_id", "ts", F.col("_k_hour").alias("hour"), F.col("_k_minute").alias("minute"),
        *[f"mean_{m}" for m in BALANCE_MEASURES],
    )


def _normalized_columns(df: DataFrame) -> DataFrame:
    return df.select("area_id", "ts", "imbalance", *SCALED)


def seasonal_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measure over (its area's mean at the same local time of day + 0.1); label unchanged."""
    cur = current_with_zone(spark, tables_dir)
    n = n_areas(spark, tables_dir)
    return _normalized_columns(seasonal.seasonal_normalize(cur, BALANCE_MEASURES, ["hour", "minute"], n_groups=n))


def seasonal_normalize_chain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised by local time of day, then by local weekday."""
    cur = current_with_zone(spark, tables_dir)
    return _normalized_columns(seasonal.seasonal_normalize_chain(cur, BALANCE_MEASURES, n_groups=n_areas(spark, tables_dir)))


def normalize_with_train_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-period rows normalised with time-of-day means learned on the training period."""
    cur = current_with_zone(spark, tables_dir)
    cut = cutoff(spark, tables_dir)
    profile = seasonal.seasonal_profile(take_split(cur, cut, "train"), SCALED, ["hour", "minute"])
    test = take_split(cur, cut, "test")
    bound = n_areas(spark, tables_dir) * 24 * 60
    return _normalized_columns(seasonal.normalize_by_profile(test, profile, BALANCE_MEASURES, ["hour", "minute"], profile_rows=bound))


def impute_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls replaced by the area's mean of the same column, label included."""
    cur = current_rows(spark, tables_dir)
    return impute.impute_mean(cur, BALANCE_MEASURES, n_groups=n_areas(spark, tables_dir)).select("area_id", "ts", *BALANCE_MEASURES)


def impute_with_train_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-period nulls replaced by the area's training-period column means."""
    cur = current_rows(spark, tables_dir)
    cut = cutoff(spark, tables_dir)
    means = impute.group_means(take_split(cur, cut, "train"), BALANCE_MEASURES)
    test = take_split(cur, cut, "test")
    filled = impute.fill_with_means(test, means, BALANCE_MEASURES, n_groups=n_areas(spark, tables_dir))
    return filled.select("area_id", "ts", *BALANCE_MEASURES)


def train_test_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current row labelled 'train' (before the common cutoff) or 'test'."""
    cur = current_rows(spark, tables_dir, []).select("area_id", "ts")
    return label_split(cur, cutoff(spark, tables_dir))


def contiguous_folds_job(spark: SparkSession, tables_dir: str, n_folds: int = 3) -> DataFrame:
    """Training rows cut in (ts, area_id) order into contiguous folds 0, 1, 2."""
    train = split_rows(spark, tables_dir, "train", []).select("area_id", "ts")
    # A block is one instant: it never decreases along (ts, area_id) and holds one row per area.
    return contiguous_folds(train, ["ts", "area_id"], F.to_date("ts"), n_folds).select("area_id", "ts", "fold")


def preview_head_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` current rows of each area in time order."""
    cur = current_rows(spark, tables_dir, ["imbalance", "consumption_actual"]).select("area_id", "ts", "imbalance", "consumption_actual")
    # Spark keeps only each task's first rows per area before the shuffle
    first = cur.withColumn("position", F.row_number().over(Window.partitionBy("area_id").orderBy("ts"))).where(F.col("position") <= n)
    return first.select("area_id", "position", "ts", "imbalance", "consumption_actual")


def off_raster_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows stamped off the 15-minute raster, with their offset in seconds."""
    return audit.off_raster_rows(current_rows(spark, tables_dir, []))


def quarter_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing quarter hours per area."""
    use_utc(spark)
    return audit.quarter_gaps(tables.read_balance(spark, tables_dir))


def imbalance_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How published imbalance values were revised between first and latest publication."""
    use_utc(spark)
    return audit.imbalance_revisions(tables.read_balance(spark, tables_dir))


def measure_null_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and NaN counts of each balance measure per area, as delivered."""
    use_utc(spark)
    raw = tables.validate(
        spark.read.parquet(tables.table_path(tables_dir, "balance_quarters")), tables.S.BALANCE_SCHEMA, "balance_quarters"
    )
    return audit.null_audit(raw, BALANCE_MEASURES)


def imbalance_by_local_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the imbalance per area and local hour of day.

    Over current rows with a non-null imbalance: n_rows, mean, sample spread and the 0.2
    and 0.8 quantiles (linear interpolation), the typical band a dispatcher plans for at
    each hour.  Both instants of the repeated autumn hour count towards the same hour.
    """
    cur = attach_zone(current_rows(spark, tables_dir, ["imbalance"]), zones(spark, tables_dir))
    rows = cur.where(F.col("imbalance").isNotNull()).select(
        "area_id", F.hour(local_wall("ts", "tz")).cast("int").alias("hour"), "imbalance"
    )
    keys = ["area_id", "hour"]
    q = exact_quantiles(rows, keys, "imbalance", [0.2, 0.8], ["q20_imbalance", "q80_imbalance"])
    m = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("imbalance").alias("mean_imbalance"), F.stddev_samp("imbalance").alias("std_imbalance")
    )
    return m.join(q, keys).select(*keys, "n_rows", "mean_imbalance", "std_imbalance", "q20_imbalance", "q80_imbalance")


def duplicate_minute_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator minutes held by more than one row."""
    return audit.duplicate_minutes(indicator(spark, tables_dir))


# Reference SQL (DuckDB).

_M = BALANCE_MEASURES
_S = SCALED
_CUTOFF_CTE = """
ext AS (SELECT epoch_us(min(ts)) AS lo, epoch_us(max(ts)) AS hi FROM cur),
cut AS (SELECT make_timestamp((lo + ((hi - lo) * 4) // 5) - (lo + ((hi - lo) * 4) // 5) % 900000000) AS cutoff FROM ext)"""

SUM_COMPONENTS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT area_id, timezone('UTC', ts) AS ts, wind_offshore + wind_onshore AS wind,
       forecast_wind_offshore + forecast_wind_onshore AS forecast_wind
FROM cur
"""

_LAGGED = ["solar", "wind", "consumption_actual", "prl_up", "prl_down", "afrr_up", "afrr_down", "mfrr_up", "mfrr_down", "imbalance"]

LAG_FEATURES_SQL = f"""
WITH {CURRENT_ROWS_CTE},
w AS (SELECT *, wind_offshore + wind_onshore AS wind FROM cur)
SELECT area_id, timezone('UTC', ts) AS ts, imbalance,
  {", ".join(f"lag({c}, {2 + i}) OVER (PARTITION BY area_id ORDER BY ts) AS {c}_delayed_{i}" for i in range(4) for c in _LAGGED)}
FROM w
"""

_LOCAL_CTE = f"""{CURRENT_ROWS_CTE},
loc AS (SELECT c.*, CAST(hour(timezone(a.tz, c.ts)) AS INTEGER) AS hh, CAST(minute(timezone(a.tz, c.ts)) AS INTEGER) AS mi,
               CAST(isodow(timezone(a.tz, c.ts)) - 1 AS INTEGER) AS dw
        FROM cur c JOIN grid_areas a USING (area_id))"""

SEASONAL_PROFILE_SQL = f"""
WITH {_LOCAL_CTE}
SELECT area_id, hh AS hour, mi AS minute, count(*) AS n_rows, {", ".join(f"avg({m}) AS {m}" for m in _M)}
FROM loc GROUP BY area_id, hh, mi
"""

PROFILE_JOIN_SQL = f"""
WITH {_LOCAL_CTE},
p AS (SELECT area_id, hh, mi, {", ".join(f"avg({m}) AS mean_{m}" for m in _M)} FROM loc GROUP BY area_id, hh, mi)
SELECT l.area_id, timezone('UTC', l.ts) AS ts, l.hh AS hour, l.mi AS minute, {", ".join(f"p.mean_{m}" for m in _M)}
FROM loc l JOIN p USING (area_id, hh, mi)
"""


def _ratio(v: str, m: str) -> str:
    return f"CASE WHEN {m} + 0.1 = 0 THEN NULL ELSE {v} / ({m} + 0.1) END"


SEASONAL_NORMALIZE_SQL = f"""
WITH {_LOCAL_CTE},
p AS (SELECT area_id, hh, mi, {", ".join(f"avg({m}) AS p_{m}" for m in _S)} FROM loc GROUP BY area_id, hh, mi)
SELECT l.area_id, timezone('UTC', l.ts) AS ts, l.imbalance, {", ".join(_ratio(f"l.{m}", f"p.p_{m}") + f" AS {m}" for m in _S)}
FROM loc l JOIN p USING (area_id, hh, mi)
"""

SEASONAL_NORMALIZE_CHAIN_SQL = f"""
WITH {_LOCAL_CTE},
p AS (SELECT area_id, hh, mi, {", ".join(f"avg({m}) AS p_{m}" for m in _S)} FROM loc GROUP BY area_id, hh, mi),
r1 AS (SELECT l.area_id, l.ts, l.dw, l.imbalance, {", ".join(_ratio(f"l.{m}", f"p.p_{m}") + f" AS {m}" for m in _S)}
       FROM loc l JOIN p USING (area_id, hh, mi)),
q AS (SELECT area_id, dw, {", ".join(f"avg({m}) AS q_{m}" for m in _S)} FROM r1 GROUP BY area_id, dw)
SELECT r1.area_id, timezone('UTC', r1.ts) AS ts, r1.imbalance, {", ".join(_ratio(f"r1.{m}", f"q.q_{m}") + f" AS {m}" for m in _S)}
FROM r1 JOIN q USING (area_id, dw)
"""

NORMALIZE_WITH_TRAIN_PROFILE_SQL = f"""
WITH {_LOCAL_CTE},{_CUTOFF_CTE},
p AS (SELECT area_id, hh, mi, {", ".join(f"avg({m}) AS p_{m}" for m in _S)}
      FROM loc WHERE timezone('UTC', ts) < (SELECT cutoff FROM cut) GROUP BY area_id, hh, mi)
SELECT l.area_id, timezone('UTC', l.ts) AS ts, l.imbalance, {", ".join(_ratio(f"l.{m}", f"p.p_{m}") + f" AS {m}" for m in _S)}
FROM loc l JOIN p USING (area_id, hh, mi)
WHERE timezone('UTC', l.ts) >= (SELECT cutoff FROM cut)
"""

IMPUTE_MEAN_SQL = f"""
WITH {CURRENT_ROWS_CTE},
m AS (SELECT area_id, {", ".join(f"avg({m}) AS m_{m}" for m in _M)} FROM cur GROUP BY area_id)
SELECT c.area_id, timezone('UTC', c.ts) AS ts, {", ".join(f"coalesce(c.{m}, m.m_{m}) AS {m}" for m in _M)}
FROM cur c JOIN m USING (area_id)
"""

IMPUTE_WITH_TRAIN_MEANS_SQL = f"""
WITH {CURRENT_ROWS_CTE},{_CUTOFF_CTE},
m AS (SELECT area_id, {", ".join(f"avg({m}) AS m_{m}" for m in _M)} FROM cur
      WHERE timezone('UTC', ts) < (SELECT cutoff FROM cut) GROUP BY area_id)
SELECT c.area_id, timezone('UTC', c.ts) AS ts, {", ".join(f"coalesce(c.{m}, m.m_{m}) AS {m}" for m in _M)}
FROM cur c LEFT JOIN m USING (area_id)
WHERE timezone('UTC', c.ts) >= (SELECT cutoff FROM cut)
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {CURRENT_ROWS_CTE},{_CUTOFF_CTE}
SELECT area_id, timezone('UTC', ts) AS ts,
       CASE WHEN timezone('UTC', ts) < (SELECT cutoff FROM cut) THEN 'train' ELSE 'test' END AS split,
       (SELECT cutoff FROM cut) AS cutoff
FROM cur
"""

_FOLDS_CTE = f"""{CURRENT_ROWS_CTE},{_CUTOFF_CTE},
tr AS (SELECT area_id, ts FROM cur WHERE timezone('UTC', ts) < (SELECT cutoff FROM cut)),
n AS (SELECT count(*) AS n FROM tr),
pos AS (SELECT area_id, ts, row_number() OVER (ORDER BY ts, area_id) - 1 AS p FROM tr),
folds AS (
  SELECT area_id, ts,
         CAST(CASE WHEN p < (n % 3) * (n // 3 + 1) THEN p // (n // 3 + 1)
                   ELSE (n % 3) + (p - (n % 3) * (n // 3 + 1)) // greatest(n // 3, 1) END AS INTEGER) AS fold
  FROM pos, n)"""

CONTIGUOUS_FOLDS_SQL = f"""
WITH {_FOLDS_CTE}
SELECT area_id, timezone('UTC', ts) AS ts, fold FROM folds
"""

PREVIEW_HEAD_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT area_id, CAST(row_number() OVER (PARTITION BY area_id ORDER BY ts) AS INTEGER) AS position,
       timezone('UTC', ts) AS ts, imbalance, consumption_actual
FROM cur QUALIFY position <= 5
"""

OFF_RASTER_ROWS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT area_id, timezone('UTC', ts) AS ts, timezone('UTC', published_at) AS published_at,
       (epoch_us(ts) % 900000000) // 1000000 AS offset_seconds
FROM cur WHERE epoch_us(ts) % 900000000 <> 0
"""

QUARTER_GAPS_SQL = """
WITH pts AS (SELECT DISTINCT area_id, epoch_us(ts) AS u FROM balance_quarters WHERE epoch_us(ts) % 900000000 = 0),
nx AS (SELECT area_id, u, lead(u) OVER (PARTITION BY area_id ORDER BY u) AS nu FROM pts)
SELECT area_id, make_timestamp(u + 900000000) AS gap_start, make_timestamp(nu - 900000000) AS gap_end,
       (nu - u) // 900000000 - 1 AS n_missing
FROM nx WHERE nu - u > 900000000
"""

IMBALANCE_REVISIONS_SQL = """
WITH r AS (SELECT DISTINCT area_id, ts, published_at, CASE WHEN isnan(imbalance) THEN NULL ELSE imbalance END AS imbalance
           FROM balance_quarters),
g AS (SELECT area_id, ts, count(*) AS n_versions, min(published_at) AS fp, max(published_at) AS lp FROM r GROUP BY area_id, ts)
SELECT g.area_id, timezone('UTC', g.ts) AS ts, g.n_versions, timezone('UTC', g.fp) AS first_published_at,
       timezone('UTC', g.lp) AS last_published_at, f.imbalance AS first_imbalance, l.imbalance AS last_imbalance,
       l.imbalance - f.imbalance AS change
FROM g JOIN r f ON f.area_id = g.area_id AND f.ts = g.ts AND f.published_at = g.fp
       JOIN r l ON l.area_id = g.area_id AND l.ts = g.ts AND l.published_at = g.lp
WHERE g.n_versions >= 2
"""

MEASURE_NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT area_id, '{m}' AS measure, count(*) AS n_rows, count(*) FILTER (WHERE {m} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE isnan({m})) AS n_nan FROM balance_quarters GROUP BY area_id"
    for m in _M
)

DUPLICATE_MINUTE_CHECK_SQL = """
WITH i AS (SELECT area_id, ts, CASE WHEN isnan(indicator) THEN NULL ELSE indicator END AS v FROM indicator_minutes)
SELECT area_id, timezone('UTC', ts) AS ts, count(*) AS n_rows,
       count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_values,
       count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) = 1 AS identical
FROM i GROUP BY area_id, ts HAVING count(*) >= 2
"""

IMBALANCE_BY_LOCAL_HOUR_SQL = f"""
WITH {CURRENT_ROWS_CTE},
h AS (SELECT c.area_id, CAST(hour(timezone(a.tz, c.ts)) AS INTEGER) AS hour, c.imbalance
      FROM cur c JOIN grid_areas a USING (area_id) WHERE c.imbalance IS NOT NULL)
SELECT area_id, hour, count(*) AS n_rows, avg(imbalance) AS mean_imbalance, stddev_samp(imbalance) AS std_imbalance,
       quantile_cont(imbalance, 0.2) AS q20_imbalance, quantile_cont(imbalance, 0.8) AS q80_imbalance
FROM h GROUP BY area_id, hour
"""
