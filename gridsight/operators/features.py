"""The quarter-hour model table.

One row per current balance row of an area (off-raster rows included), with the label,
the forecast wind, 40 real-time lags, seasonally normalised measures, the holiday flag,
frequency and indicator features, mean-filled gaps and calendar encodings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from gridsight.operators import calendar, impute, seasonal
from gridsight.operators.balance import lag_features, sum_components
from gridsight.operators.buckets import frequency_features
from gridsight.operators.joins import area_count, attach_zone
from gridsight.operators.resample import indicator_features
from gridsight.schema import LAGGED_COLUMNS, lag_column_names
from gridsight.session import checkpoint

FREQUENCY_FEATURES = ["frequency_q80", "frequency_q20", "frequency_mean", "frequency_std"]
CALENDAR_FEATURES = ["hour", "minute", "dayofweek"]
KEYS = ["area_id", "ts"]
LABEL = "imbalance"


def feature_table(
    current: DataFrame,
    freq: DataFrame,
    indicator: DataFrame,
    zones: DataFrame,
    holidays: list[dt.date] | None = None,
    eps: float = 0.1,
    cut_lineage: bool = True,
    learn: Column | None = None,
) -> DataFrame:
    """Build the model table from current balance rows and the raw frequency and indicator rows.

    Statistics (seasonal means, fill values, frequency profiles) come from the given rows
    only, so a training or test split is processed on its own.  Each profile and fill
    value is a small aggregate joined back onto its own input; to keep that input from
    being recomputed (and the plan from doubling at every step) the lagged rows and the
    normalised rows are checkpointed to the shared folder when ``cut_lineage`` is set.
    With ``learn``, a condition on ``ts``, statistics come only from the rows that meet it.
    """
    # joined while rows are narrow: the lags make them four times as wide
    freq_feat = frequency_features(freq, zones, learn)
    ind_feat = indicator_features(indicator, zones)
    joined = sum_components(current).join(freq_feat, KEYS, "left").join(ind_feat, KEYS, "left")
    lagged = lag_features(joined).drop("published_at")
    if cut_lineage:
        lagged = checkpoint(lagged)
    with_zone = attach_zone(lagged, zones)
    measures = [c for c in lagged.columns if c not in KEYS + FREQUENCY_FEATURES + ["indicator"]]
    normalized = seasonal.seasonal_normalize_chain(with_zone, measures, eps=eps, n_groups=area_count(zones), learn=learn)
    flagged = calendar.holiday_flag(normalized, holidays)
    if cut_lineage:
        flagged = checkpoint(flagged)
    fill = [f.name for f in flagged.schema.fields if f.name not in KEYS + ["tz"] and isinstance(f.dataType, T.DoubleType)]
    filled = impute.impute_mean(flagged, fill, n_groups=area_count(zones), learn=learn)
    encoded = calendar.temporal_encoding(filled)
    return encoded.select(*table_columns(current.columns))


def table_columns(balance_columns: list[str]) -> list[str]:
    """The model table's columns, in order, for current balance rows with these columns."""
    parts = {"wind_offshore", "wind_onshore", "forecast_wind_offshore", "forecast_wind_onshore", "published_at"}
    lagged_away = set(LAGGED_COLUMNS) - {LABEL}
    extra = [c for c in balance_columns if c not in KEYS and c not in parts and c not in lagged_away and c != LABEL]
    return KEYS + [LABEL] + extra + ["forecast_wind"] + lag_column_names() + ["holiday"] + FREQUENCY_FEATURES + ["indicator"] + CALENDAR_FEATURES


def feature_names(table: DataFrame) -> list[str]:
    """Model inputs in table order: every column except the keys and the label."""
    return [c for c in table.columns if c not in KEYS and c != LABEL]
