"""Seasonal profiles and seasonal normalisation.

A seasonal profile is the mean of each measure per area and calendar key (local hour and
minute, or local weekday), nulls skipped.  Normalising divides a value by its profile
mean plus ``eps``; label columns (names containing ``imbalance``) are never divided, and
a zero divisor gives null.  Profiles are small (at most 96 or 7 rows per area); the join
back is an equi-join that adaptive execution turns into a broadcast once the profile's
real size is known, so no size is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsight.functions.clock import local_wall
from gridsight.functions.signal import eps_ratio
from gridsight.operators.aggregates import mean_map, wide_means
from gridsight.operators.joins import bounded_broadcast

KEY_FUNCS = {
    "hour": lambda wall: F.hour(wall),
    "minute": lambda wall: F.minute(wall),
    "dayofweek": lambda wall: F.weekday(wall),
    "weekday": lambda wall: F.weekday(wall),
    "day": lambda wall: F.dayofmonth(wall),
    "month": lambda wall: F.month(wall),
}


def seasonal_key_columns(keys: list[str], tz: str = "tz") -> dict[str, Column]:
    unknown = [k for k in keys if k not in KEY_FUNCS]
    if unknown:
        raise ValueError(f"unknown seasonal key(s) {unknown}; choose from {sorted(KEY_FUNCS)}")
    wall = local_wall("ts", tz)
    return {f"_k_{k}": KEY_FUNCS[k](wall).cast("int") for k in keys}


def is_exempt(name: str) -> bool:
    """Label columns are never rescaled."""
    return "imbalance" in name


def seasonal_profile(
    df: DataFrame, measures: list[str], keys: list[str] = ("hour", "minute"), group: tuple[str, ...] = ("area_id",), tz: str = "tz"
) -> DataFrame:
    """Per group and key: ``n_rows`` and the mean of each measure (nulls skipped)."""
    kc = seasonal_key_columns(list(keys), tz)
    keyed = df.withColumns(kc)
    prof = wide_means(keyed, [*group, *kc.keys()], list(measures), count="n_rows")
    return prof.withColumnsRenamed({f"_k_{k}": k for k in keys})


def normalize_by_profile(
    df: DataFrame,
    profile: DataFrame,
    measures: list[str],
    keys: list[str] = ("hour", "minute"),
    group: tuple[str, ...] = ("area_id",),
    eps: float = 0.1,
    tz: str = "tz",
    how: str = "inner",
    profile_rows: int | None = None,
) -> DataFrame:
    """Divide each non-exempt measure by (its profile mean + eps); other columns unchanged.

    ``profile_rows`` is a proven upper bound of the profile's rows; within the broadcast
    limit the profile is broadcast, so the measured rows are never shuffled.
    """
    kc = seasonal_key_columns(list(keys), tz)
    scaled = [m for m in measures if not is_exempt(m)]
    prof = profile.select(
        *group, *[F.col(k).alias(f"_k_{k}") for k in keys], *[F.col(m).alias(f"_mean_{m}") for m in scaled]
    )
    if profile_rows is not None:
        prof = bounded_broadcast(prof, profile_rows)
    joined = df.withColumns(kc).join(prof, [*group, *kc.keys()], how)
    out = joined.withColumns({m: eps_ratio(m, f"_mean_{m}", eps) for m in scaled})
    return out.select(*df.columns)


def seasonal_normalize(
    df: DataFrame,
    measures: list[str],
    keys: list[str] = ("hour", "minute"),
    group: tuple[str, ...] = ("area_id",),
    eps: float = 0.1,
    tz: str = "tz",
    n_groups: int | None = None,
    learn: Column | None = None,
) -> DataFrame:
    """Normalise measures by their own seasonal means (profile from ``df`` itself).

    With ``learn``, only rows that meet it enter the profile; a measure whose group and key
    have no such row becomes null.

    The profile is one map of means per group and key, from a single aggregate.
    ``n_groups`` bounds the number of groups (areas); with it the profile's size is
    bounded by the number of key values per group and broadcast when small.
    """
    scaled = [m for m in measures if not is_exempt(m)]
    kc = seasonal_key_columns(list(keys), tz)
    keyed = df.withColumns(kc)
    means = mean_map(keyed if learn is None else keyed.where(learn), [*group, *kc.keys()], scaled)
    # widen on the small profile table, so each row meets plain columns, not map lookups
    profile = means.select(*group, *kc.keys(), *[F.col("_means")[m].alias(f"_mean_{m}") for m in scaled])
    if n_groups is not None:
        profile = bounded_broadcast(profile, n_groups * key_cardinality(keys))
    joined = keyed.join(profile, [*group, *kc.keys()], "inner" if learn is None else "left")
    out = joined.withColumns({m: eps_ratio(m, f"_mean_{m}", eps) for m in scaled})
    return out.select(*df.columns)


def key_cardinality(keys: list[str]) -> int:
    """Upper bound of distinct values of a seasonal key combination."""
    sizes = {"hour": 24, "minute": 60, "dayofweek": 7, "weekday": 7, "day": 31, "month": 12}
    n = 1
    for k in keys:
        n *= sizes[k]
    return n


def seasonal_normalize_chain(
    df: DataFrame,
    measures: list[str],
    group: tuple[str, ...] = ("area_id",),
    eps: float = 0.1,
    tz: str = "tz",
    n_groups: int | None = None,
    learn: Column | None = None,
) -> DataFrame:
    """Normalise by local time of day, then the results by local weekday."""
    by_time = seasonal_normalize(df, measures, ["hour", "minute"], group, eps, tz, n_groups, learn)
    return seasonal_normalize(by_time, measures, ["dayofweek"], group, eps, tz, n_groups, learn)
