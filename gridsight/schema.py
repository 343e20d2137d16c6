"""Column names, table schemas and the default constants of the forecasting model."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The 14 double measures of a quarter-hour balance row, in table order.
BALANCE_MEASURES = [
    "wind_offshore",
    "wind_onshore",
    "forecast_wind_offshore",
    "forecast_wind_onshore",
    "solar",
    "consumption_actual",
    "prl_up",
    "prl_down",
    "afrr_up",
    "afrr_down",
    "mfrr_up",
    "mfrr_down",
    "imbalance",
    "day_ahead_price",
]

# The 13 measures a CSV delivery of balance data carries (no price), in header order.
CSV_MAIN_MEASURES = BALANCE_MEASURES[:13]

LABEL = "imbalance"

# Real-time columns that are only known with a delay and therefore enter the model lagged.
LAGGED_COLUMNS = [
    "solar",
    "wind",
    "consumption_actual",
    "prl_up",
    "prl_down",
    "afrr_up",
    "afrr_down",
    "mfrr_up",
    "mfrr_down",
    "imbalance",
]

# Lag i of a real-time column is the value FIRST_LAG + i rows earlier.
FIRST_LAG = 2
N_LAGS = 4

# Fixed holiday dates of the model (local dates), used when no calendar table is given.
DEFAULT_HOLIDAYS = [
    _dt.date(2022, 10, 3),
    _dt.date(2022, 12, 25),
    _dt.date(2022, 12, 26),
    _dt.date(2023, 1, 1),
]

RASTER_MINUTES = 15  # width of a balance interval
HEAD_MINUTES = 5  # a bucket's head: offsets 0 to 5 minutes, both ends included
NOMINAL_HZ = 50.0
DEADBAND_HZ = 0.02
SEASONAL_EPS = 0.1

BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("published_at", T.TimestampType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in BALANCE_MEASURES]
)

FREQ_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("va", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

RECORDING_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("recorder_id", T.StringType()),
        T.StructField("seq_no", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("va", T.DoubleType()),
    ]
)

INDICATOR_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("indicator", T.DoubleType()),
    ]
)

AREA_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("nominal_hz", T.DoubleType()),
        T.StructField("has_offshore", T.BooleanType()),
        T.StructField("capacity_mw", T.DoubleType()),
    ]
)

HOLIDAY_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("holiday_date", T.DateType()),
        T.StructField("label", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def lag_column_names() -> list[str]:
    """The 40 lag feature names, ordered by lag index, then by column."""
    return [f"{c}_delayed_{i}" for i in range(N_LAGS) for c in LAGGED_COLUMNS]
