"""Forecast evaluation jobs on the balance data: lag forecasts as candidates, fold scores,
score summaries, ranking, and constant-forecast baselines on the test period.

The candidates here are the four lagged-label forecasts (candidate k forecasts the
imbalance by ``imbalance_delayed_k``), which exercise the same scoring, summary and
ranking path that the boosted-tree search uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.operators import evaluation as ev
from gridsight.operators.balance import lag_features
from gridsight.operators.impute import fill_with_means, group_means
from gridsight.operators.ordering import contiguous_folds
from gridsight.operators.split import take_split
from gridsight.operators.joins import bounded_broadcast
from gridsight.plans.balance import _CUTOFF_CTE, n_areas
from gridsight.plans.common import current_rows, cutoff
from gridsight.plans.timeline import CURRENT_ROWS_CTE
from gridsight.schema import N_LAGS


def regression_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: error of forecasting the imbalance by its value two quarter hours earlier."""
    lagged = lag_features(current_rows(spark, tables_dir, ["imbalance"]), columns=["imbalance"], n_lags=1)
    return ev.error_metrics(lagged, "imbalance", "imbalance_delayed_0", ["area_id"])


def forecast_error_by_horizon_job(spark: SparkSession, tables_dir: str, max_horizon: int = 8) -> DataFrame:
    """Per area and horizon h (1 to ``max_horizon`` quarter-hour rows): error of forecasting
    the imbalance by its value h rows earlier.

    Shows how fast the imbalance decorrelates, the yardstick for any model that must
    forecast with publication delay.  Lags count rows per area in time order.
    """
    cur = current_rows(spark, tables_dir, ["imbalance"])
    lagged = lag_features(cur, columns=["imbalance"], first_lag=1, n_lags=max_horizon)
    per_h = lagged.select(
        "area_id",
        "imbalance",
        F.explode(
            F.array(*[F.struct(F.lit(h + 1).alias("horizon"), F.col(f"imbalance_delayed_{h}").alias("f")) for h in range(max_horizon)])
        ).alias("_h"),
    ).select("area_id", F.col("_h.horizon").alias("horizon"), "imbalance", F.col("_h.f").alias("f"))
    out = ev.error_metrics(per_h, "imbalance", "f", ["area_id", "horizon"])
    return out.select("area_id", F.col("horizon").cast("int"), "n_rows", "mse", "mae")


def fold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(candidate, fold, n_rows, score) of the four lag forecasts on the training folds."""
    cur = current_rows(spark, tables_dir, ["imbalance"])
    train = take_split(cur, cutoff(spark, tables_dir), "train").select("area_id", "ts", "imbalance")
    folds = contiguous_folds(train, ["ts", "area_id"], F.to_date("ts"))
    lagged = lag_features(folds, columns=["imbalance"], n_lags=N_LAGS)
    per_candidate = lagged.select(
        "fold",
        "imbalance",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("candidate"), F.col(f"imbalance_delayed_{k}").alias("forecast")) for k in range(N_LAGS)])
        ).alias("_c"),
    ).select(F.col("_c.candidate").alias("candidate"), "fold", "imbalance", F.col("_c.forecast").alias("forecast"))
    return ev.neg_rmse_by(per_candidate, "imbalance", "forecast", ["candidate", "fold"]).select(
        F.col("candidate").cast("int"), F.col("fold").cast("int"), "n_rows", "score"
    )


def fold_rmse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative RMSE per fold of the four lag forecasts."""
    return fold_scores(spark, tables_dir)


def cv_score_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population spread of fold scores per candidate."""
    return ev.cv_summary(fold_scores(spark, tables_dir))


def rank_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates ranked by mean score, ties sharing the best rank."""
    return ev.rank_by_score(ev.cv_summary(fold_scores(spark, tables_dir))).select("candidate", "mean_score", "rank")


def top_candidates_job(spark: SparkSession, tables_dir: str, n_top: int = 3) -> DataFrame:
    """The best-ranked candidates (ties included) with score, spread and parameters."""
    ranked = ev.rank_by_score(ev.cv_summary(fold_scores(spark, tables_dir)))
    params = F.create_map(F.lit("lag"), F.concat(F.lit("imbalance_delayed_"), F.col("candidate").cast("string")))
    return ev.top_ranked(ranked, n_top).select("rank", "candidate", "mean_score", "std_score", params.alias("params"))


def test_labels(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train rows, test rows with the label filled by the area's test mean)."""
    cur = current_rows(spark, tables_dir, ["imbalance"]).select("area_id", "ts", "imbalance")
    cut = cutoff(spark, tables_dir)
    test = take_split(cur, cut, "test")
    filled = fill_with_means(test, group_means(test, ["imbalance"]), ["imbalance"], n_groups=n_areas(spark, tables_dir))
    return take_split(cur, cut, "train"), filled


def zero_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of an all-zero imbalance forecast on the test period."""
    _, test = test_labels(spark, tables_dir)
    return ev.error_metrics(test, "imbalance", F.lit(0.0))


def mean_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error on the test period of forecasting each area's training-period mean imbalance."""
    train, test = test_labels(spark, tables_dir)
    means = train.groupBy("area_id").agg(F.avg("imbalance").alias("forecast"))
    means = bounded_broadcast(means, n_areas(spark, tables_dir))
    return ev.error_metrics(test.join(means, "area_id", "left"), "imbalance", "forecast")


# Reference SQL (DuckDB).

REGRESSION_METRICS_SQL = f"""
WITH {CURRENT_ROWS_CTE},
l AS (SELECT area_id, imbalance, lag(imbalance, 2) OVER (PARTITION BY area_id ORDER BY ts) AS f FROM cur)
SELECT area_id, count(*) AS n_rows, avg((imbalance - f) * (imbalance - f)) AS mse, avg(abs(imbalance - f)) AS mae
FROM l WHERE imbalance IS NOT NULL AND f IS NOT NULL GROUP BY area_id
"""

_FOLD_SCORES_CTE = f"""{CURRENT_ROWS_CTE},{_CUTOFF_CTE},
tr AS (SELECT area_id, ts, imbalance FROM cur WHERE timezone('UTC', ts) < (SELECT cutoff FROM cut)),
n AS (SELECT count(*) AS n FROM tr),
pos AS (SELECT *, row_number() OVER (ORDER BY ts, area_id) - 1 AS p FROM tr),
fo AS (SELECT *, CAST(CASE WHEN p < (n % 3) * (n // 3 + 1) THEN p // (n // 3 + 1)
                      ELSE (n % 3) + (p - (n % 3) * (n // 3 + 1)) // greatest(n // 3, 1) END AS INTEGER) AS fold
       FROM pos, n),
lg AS (SELECT fold, imbalance, {", ".join(f"lag(imbalance, {2 + k}) OVER (PARTITION BY area_id ORDER BY ts) AS f{k}" for k in range(4))} FROM fo),
c AS ({" UNION ALL ".join(f"SELECT {k} AS candidate, fold, imbalance, f{k} AS f FROM lg" for k in range(4))}),
fs AS (SELECT CAST(candidate AS INTEGER) AS candidate, fold, count(*) AS n_rows, -sqrt(avg((imbalance - f) * (imbalance - f))) AS score
       FROM c WHERE imbalance IS NOT NULL AND f IS NOT NULL GROUP BY candidate, fold),
sm AS (SELECT candidate, CAST(count(score) AS INTEGER) AS n_folds, avg(score) AS mean_score, stddev_pop(score) AS std_score
       FROM fs GROUP BY candidate),
rk AS (SELECT *, CAST(rank() OVER (ORDER BY mean_score DESC) AS INTEGER) AS rank FROM sm)"""

FOLD_RMSE_SQL = f"WITH {_FOLD_SCORES_CTE}\nSELECT candidate, fold, n_rows, score FROM fs"
CV_SCORE_SUMMARY_SQL = f"WITH {_FOLD_SCORES_CTE}\nSELECT candidate, n_folds, mean_score, std_score FROM sm"
RANK_CANDIDATES_SQL = f"WITH {_FOLD_SCORES_CTE}\nSELECT candidate, mean_score, rank FROM rk"
TOP_CANDIDATES_SQL = f"""WITH {_FOLD_SCORES_CTE}
SELECT rank, candidate, mean_score, std_score, MAP {{'lag': 'imbalance_delayed_' || candidate}} AS params
FROM rk WHERE rank <= 3 ORDER BY rank, candidate"""

_TEST_LABEL_CTE = f"""{CURRENT_ROWS_CTE},{_CUTOFF_CTE},
te AS (SELECT area_id, imbalance FROM cur WHERE timezone('UTC', ts) >= (SELECT cutoff FROM cut)),
lab AS (SELECT area_id, coalesce(imbalance, avg(imbalance) OVER (PARTITION BY area_id)) AS y FROM te)"""

ZERO_BASELINE_SQL = f"""WITH {_TEST_LABEL_CTE}
SELECT count(*) AS n_rows, avg(y * y) AS mse, avg(abs(y)) AS mae FROM lab WHERE y IS NOT NULL"""

MEAN_BASELINE_SQL = f"""WITH {_TEST_LABEL_CTE},
tm AS (SELECT area_id, avg(imbalance) AS f FROM cur WHERE timezone('UTC', ts) < (SELECT cutoff FROM cut) GROUP BY area_id)
SELECT count(*) AS n_rows, avg((y - f) * (y - f)) AS mse, avg(abs(y - f)) AS mae
FROM lab JOIN tm USING (area_id) WHERE y IS NOT NULL AND f IS NOT NULL"""

FORECAST_ERROR_BY_HORIZON_SQL = f"""WITH {CURRENT_ROWS_CTE},
l AS (SELECT area_id, imbalance, {", ".join(f"lag(imbalance, {h}) OVER (PARTITION BY area_id ORDER BY ts) AS f{h}" for h in range(1, 9))} FROM cur),
h AS ({" UNION ALL ".join(f"SELECT area_id, {h} AS horizon, imbalance, f{h} AS f FROM l" for h in range(1, 9))})
SELECT area_id, CAST(horizon AS INTEGER) AS horizon, count(*) AS n_rows, avg((imbalance - f) * (imbalance - f)) AS mse,
       avg(abs(imbalance - f)) AS mae
FROM h WHERE imbalance IS NOT NULL AND f IS NOT NULL GROUP BY area_id, horizon"""
