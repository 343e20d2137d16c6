"""Typed readers for the grid tables.

Each reader checks that the required columns exist with the expected types, failing
the job otherwise, and turns NaN measures into SQL NULL (averages then skip them, and
NaN and NULL compare as the same missing value).  Extra columns pass through.

A table lives at ``{tables_dir}/{name}.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsight import schema as S
from gridsight.functions.signal import nan_to_null


class SchemaError(ValueError):
    """A required column is missing or has another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def nanos_as_timestamps(df: DataFrame, required: T.StructType) -> DataFrame:
    """Timestamp columns stored as nanoseconds and read as ``bigint`` become instants.

    Parquet written by pandas often holds nanosecond timestamps, which Spark reads as
    longs when ``spark.sql.legacy.parquet.nanosAsLong`` is set.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    fix = {
        f.name: F.timestamp_micros(F.floor(F.col(f.name) / 1000))
        for f in required.fields
        if isinstance(f.dataType, T.TimestampType) and isinstance(actual.get(f.name), T.LongType)
    }
    return df.withColumns(fix) if fix else df


def validate(df: DataFrame, required: T.StructType, table: str) -> DataFrame:
    """Fail when a required column is missing or typed differently."""
    df = nanos_as_timestamps(df, required)
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in required.fields:
        if field.name not in actual:
            raise SchemaError(f"{table}: missing column {field.name!r}")
        if actual[field.name] != field.dataType:
            raise SchemaError(
                f"{table}: column {field.name!r} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df


def clean_doubles(df: DataFrame, columns: list[str]) -> DataFrame:
    """NaN -> NULL in the given double columns, keeping column order."""
    wanted = set(columns)
    return df.select(*[nan_to_null(c).alias(c) if c in wanted else c for c in df.columns])


def read_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``balance_quarters`` as stored (repeats and revisions included), NaN as null."""
    df = validate(spark.read.parquet(table_path(tables_dir, "balance_quarters")), S.BALANCE_SCHEMA, "balance_quarters")
    return clean_doubles(df, S.BALANCE_MEASURES)


def read_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``freq_samples`` as stored, NaN readings as null."""
    df = validate(spark.read.parquet(table_path(tables_dir, "freq_samples")), S.FREQ_SCHEMA, "freq_samples")
    return clean_doubles(df, ["va"])


def read_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``recorder_readings`` as stored, NaN readings as null."""
    df = validate(spark.read.parquet(table_path(tables_dir, "recorder_readings")), S.RECORDING_SCHEMA, "recorder_readings")
    return clean_doubles(df, ["va"])


def read_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``indicator_minutes`` as stored, NaN as null."""
    df = validate(spark.read.parquet(table_path(tables_dir, "indicator_minutes")), S.INDICATOR_SCHEMA, "indicator_minutes")
    return clean_doubles(df, ["indicator"])


def read_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``grid_areas``: one row per control area with its zone and country."""
    required = T.StructType([S.AREA_SCHEMA["area_id"], S.AREA_SCHEMA["area_code"], S.AREA_SCHEMA["country"], S.AREA_SCHEMA["tz"]])
    return validate(spark.read.parquet(table_path(tables_dir, "grid_areas")), required, "grid_areas")


def read_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``public_holidays``: (country, holiday_date, label), possibly repeated."""
    required = T.StructType([S.HOLIDAY_SCHEMA["country"], S.HOLIDAY_SCHEMA["holiday_date"]])
    return validate(spark.read.parquet(table_path(tables_dir, "public_holidays")), required, "public_holidays")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feed_lines``: raw CSV deliveries, one row per line."""
    return validate(spark.read.parquet(table_path(tables_dir, "feed_lines")), S.FEED_SCHEMA, "feed_lines")


def area_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(area_id, tz): the small per-area lookup joined to every time series."""
    return read_areas(spark, tables_dir).select("area_id", "tz")
