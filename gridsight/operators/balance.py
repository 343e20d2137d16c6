"""Balance-row transforms: component sums and real-time lags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.operators.ordering import blocked_lags, positions
from gridsight.schema import FIRST_LAG, LAGGED_COLUMNS, N_LAGS


def sum_components(df: DataFrame, drop_parts: bool = True) -> DataFrame:
    """``wind`` = offshore + onshore and ``forecast_wind`` likewise; a null part gives null.

    The new columns go last, as the parts are dropped.
    """
    out = df.withColumns(
        {
            "wind": F.col("wind_offshore") + F.col("wind_onshore"),
            "forecast_wind": F.col("forecast_wind_offshore") + F.col("forecast_wind_onshore"),
        }
    )
    if drop_parts:
        out = out.drop("wind_offshore", "wind_onshore", "forecast_wind_offshore", "forecast_wind_onshore")
    return out


def lag_features(
    df: DataFrame,
    columns: list[str] = LAGGED_COLUMNS,
    first_lag: int = FIRST_LAG,
    n_lags: int = N_LAGS,
    keep: tuple[str, ...] = ("imbalance",),
    keys: tuple[str, ...] = ("area_id",),
    block_rows: int = 4096,
) -> DataFrame:
    """Add ``<c>_delayed_<i>`` = c of the row ``first_lag + i`` places earlier per key.

    Lags count rows ordered by ``ts`` (a missing quarter hour stretches them).  The lagged
    originals are dropped except ``keep``.  Positions are computed per (key, UTC day) and
    lags per fixed-size position block, so no task holds a whole area's history.
    """
    pos = positions(df, list(keys), ["ts"], F.to_date("ts"), out="_pos")
    lags = {f"{c}_delayed_{i}": (c, first_lag + i) for i in range(n_lags) for c in columns}
    lagged = blocked_lags(pos, list(keys), "_pos", lags, block_rows=block_rows).drop("_pos")
    dropped = [c for c in columns if c not in keep]
    ordered = [c for c in df.columns if c not in dropped] + list(lags)
    return lagged.select(*ordered)
