"""Jobs that watch the data: netted imbalance, telling lags, lags as published, frequency excursions, straying meters, drifting features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.operators.balance import sum_components
from gridsight.operators.coupling import lag_correlations, netted
from gridsight.operators.drift import feature_drift
from gridsight.operators.features import feature_names
from gridsight.operators.grid_frequency import excursions, judged, meter_agreement
from gridsight.operators.joins import attach_zone
from gridsight.operators.published import lags_as_published, settlement
from gridsight.plans.common import current_rows, frequency
from gridsight.plans.features import quarter_feature_table_job
from gridsight.plans.timeline import CURRENT_ROWS_CTE
from gridsight.schema import LABEL, LAGGED_COLUMNS, N_LAGS
from gridsight.session import checkpoint, new_output_dir, use_utc
from gridsight.sources import tables


#: Lags whose correlation with the imbalance is reported: from half an hour to a week, in quarter hours.
SHORTEST_LAG, LONGEST_LAG = 2, 672


def imbalance_netting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each area's imbalance other areas offset in the same quarter hour."""
    rows = current_rows(spark, tables_dir, [LABEL]).select("area_id", "ts", LABEL)
    return netted(rows.where(F.col(LABEL).isNotNull()))


def lag_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which past values of which signals tell most about an area's imbalance."""
    return lag_correlations(sum_components(current_rows(spark, tables_dir)), LAGGED_COLUMNS, SHORTEST_LAG, LONGEST_LAG)


def lags_as_published_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lagged features as they stood when each forecast was due."""
    use_utc(spark)
    return lags_as_published(tables.read_balance(spark, tables_dir))


def imbalance_settlement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's imbalance energy in money per local month, as first published and as finally revised."""
    use_utc(spark)
    balance = tables.read_balance(spark, tables_dir).select("area_id", "ts", "published_at", LABEL, "day_ahead_price")
    return settlement(attach_zone(balance, tables.area_zones(spark, tables_dir)))


def frequency_excursions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of readings beyond 50 Hz plus or minus 0.2 Hz, meters and disturbance recorders as one series."""
    metered = frequency(spark, tables_dir).distinct().select("area_id", "ts", "va")
    recorded = tables.read_recordings(spark, tables_dir).distinct().select("area_id", "ts", "va")
    return excursions(metered.unionByName(recorded))


def frequency_glitches_job(spark: SparkSession, tables_dir: str, clean_path: str | None = None) -> DataFrame:
    """Readings that are measuring faults; all readings are written to ``clean_path``, faulty values as null.

    One fault spoils the features of its quarter hour.  Without a path, a new folder in the warehouse is taken.
    """
    readings = frequency(spark, tables_dir).distinct()
    found = checkpoint(judged(readings))
    clean = found.withColumn("va", F.when(~F.col("glitch"), F.col("va"))).select(readings.columns)
    clean.write.parquet(clean_path or new_output_dir(spark, "clean-frequency"))
    return found.where("glitch").select("area_id", "ts", "device_id", "va", "received_at", "n_neighbours", "level")


def meter_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each meter strays from the synchronous grid, day by day."""
    return meter_agreement(frequency(spark, tables_dir).distinct())


def feature_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which model features are distributed differently in the test period than in the training period."""
    train, test = (quarter_feature_table_job(spark, tables_dir, split) for split in ("train", "test"))
    return feature_drift(train, test, feature_names(train))


IMBALANCE_NETTING_SQL = f"""
WITH {CURRENT_ROWS_CTE},
s AS (SELECT ts, sum(greatest(imbalance, 0)) AS over, sum(greatest(-imbalance, 0)) AS under FROM cur GROUP BY ts)
SELECT area_id, timezone('UTC', ts) AS ts, imbalance,
       CASE WHEN imbalance > 0 THEN imbalance * least(over, under) / over WHEN imbalance < 0 THEN imbalance * least(over, under) / under ELSE 0 END AS netted
FROM cur JOIN s USING (ts) WHERE imbalance IS NOT NULL
"""

LAG_CORRELATIONS_SQL = f"""
WITH {CURRENT_ROWS_CTE},
w AS (SELECT *, wind_offshore + wind_onshore AS wind FROM cur),
s AS (UNPIVOT (SELECT area_id, ts, {", ".join(LAGGED_COLUMNS)} FROM w) ON {", ".join(LAGGED_COLUMNS)} INTO NAME signal VALUE x),
p AS (SELECT area_id, signal, (epoch_us(c.ts) - epoch_us(s.ts)) // 900000000 AS lag, x, c.imbalance AS y
      FROM cur c JOIN s USING (area_id) WHERE (epoch_us(c.ts) - epoch_us(s.ts)) % 900000000 = 0 AND y IS NOT NULL)
SELECT area_id, signal, CAST(lag AS INTEGER) AS lag, count(*) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM p WHERE lag BETWEEN {SHORTEST_LAG} AND {LONGEST_LAG} GROUP BY ALL HAVING count(*) >= 2
"""

_LAGS = ", ".join(f"max({c}) FILTER (n = {i + 1}) AS {c}_delayed_{i}" for i in range(N_LAGS) for c in LAGGED_COLUMNS)

LAGS_AS_PUBLISHED_SQL = f"""
WITH p AS (SELECT DISTINCT area_id, ts, published_at, {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in LAGGED_COLUMNS if c != "wind")},
                  CASE WHEN isnan(wind_offshore + wind_onshore) THEN NULL ELSE wind_offshore + wind_onshore END AS wind
           FROM balance_quarters),
f AS (SELECT area_id, ts, arg_max(struct_pack(v := imbalance), published_at).v AS label FROM p GROUP BY area_id, ts),
k AS (SELECT f.area_id, f.ts AS due, p.*, row_number() OVER (PARTITION BY f.area_id, f.ts, p.ts ORDER BY p.published_at DESC) AS version
      FROM f JOIN p ON p.area_id = f.area_id AND p.ts < f.ts AND p.published_at <= f.ts),
r AS (SELECT *, row_number() OVER (PARTITION BY area_id, due ORDER BY ts DESC) AS n FROM k WHERE version = 1),
l AS (SELECT area_id, due, max(ts) AS known_ts, {_LAGS} FROM r WHERE n <= {N_LAGS} GROUP BY area_id, due)
SELECT f.area_id, timezone('UTC', f.ts) AS ts, f.label AS imbalance, timezone('UTC', l.known_ts) AS known_ts, l.* EXCLUDE (area_id, due, known_ts)
FROM f LEFT JOIN l ON l.area_id = f.area_id AND l.due = f.ts
"""

IMBALANCE_SETTLEMENT_SQL = """
WITH p AS (SELECT DISTINCT area_id, ts, published_at, CASE WHEN NOT isnan(imbalance) THEN imbalance END * 0.25 AS energy,
                  CASE WHEN NOT isnan(day_ahead_price) THEN day_ahead_price END AS price FROM balance_quarters),
q AS (SELECT area_id, ts, arg_min(struct_pack(v := energy * price), published_at).v AS first, arg_max(struct_pack(v := energy * price), published_at).v AS final,
             arg_max(struct_pack(v := energy), published_at).v AS energy FROM p GROUP BY area_id, ts)
SELECT area_id, CAST(date_trunc('month', timezone(tz, ts)) AS DATE) AS month, count(*) AS n_quarters, count(*) FILTER (final IS NULL) AS n_unpriced,
       count(*) FILTER (first IS DISTINCT FROM final) AS n_revised, coalesce(sum(energy), 0) AS energy_mwh,
       coalesce(sum(first), 0) AS first_amount_eur, coalesce(sum(final), 0) AS final_amount_eur
FROM q JOIN grid_areas USING (area_id) GROUP BY area_id, month
"""

FREQUENCY_EXCURSIONS_SQL = """
WITH r AS (SELECT area_id, ts, va FROM (SELECT DISTINCT * FROM freq_samples)
           UNION ALL SELECT area_id, ts, va FROM (SELECT DISTINCT * FROM recorder_readings)),
i AS (SELECT area_id, ts, count(*) FILTER (abs(va - 50.0) > 0.2) AS n, max(va - 50.0) AS high, min(va - 50.0) AS low
      FROM r WHERE va IS NOT NULL AND NOT isnan(va) GROUP BY area_id, ts),
g AS (SELECT *, sum(CASE WHEN n = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY area_id ORDER BY ts) AS run FROM i)
SELECT area_id, timezone('UTC', min(ts)) AS start_ts, timezone('UTC', max(ts)) AS end_ts, CAST(sum(n) AS BIGINT) AS n_readings,
       CASE WHEN max(high) >= -min(low) THEN max(high) ELSE min(low) END AS peak_deviation,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds
FROM g WHERE n > 0 GROUP BY area_id, run
"""

FREQUENCY_GLITCHES_SQL = """
WITH r AS (SELECT DISTINCT * FROM freq_samples),
n AS (SELECT *, count(*) OVER near AS n_neighbours, median(va) OVER near AS level FROM r WHERE va IS NOT NULL AND NOT isnan(va)
      WINDOW near AS (PARTITION BY area_id ORDER BY ts RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND INTERVAL 5 MINUTES FOLLOWING))
SELECT area_id, timezone('UTC', ts) AS ts, device_id, va, timezone('UTC', received_at) AS received_at, n_neighbours, level
FROM n WHERE n_neighbours >= 5 AND abs(va - level) > 0.2
"""

METER_AGREEMENT_SQL = """
WITH r AS (SELECT DISTINCT * FROM freq_samples WHERE va IS NOT NULL AND NOT isnan(va)),
g AS (SELECT date_trunc('minute', ts) AS minute, median(va) AS grid FROM r GROUP BY minute HAVING count(DISTINCT (area_id, device_id)) >= 3),
o AS (SELECT area_id, device_id, CAST(timezone('UTC', ts) AS DATE) AS utc_date, va - grid AS d FROM r JOIN g ON minute = date_trunc('minute', ts))
SELECT area_id, device_id, utc_date, count(*) AS n_readings, round(median(d), 6) AS median_offset, avg(abs(d)) AS mean_abs_offset
FROM o GROUP BY area_id, device_id, utc_date
"""
