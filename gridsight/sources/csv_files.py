"""Reading delivered CSV files (one folder of files per kind) with a declared schema.

Files have a header line with the kind's columns; ``ts`` is written with a UTC offset or
as UTC with ``Z``.  Values that do not parse become null (Spark's permissive CSV mode);
use ``gridsight.sources.feed`` when bad lines must be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsight.sources.feed import KIND_COLUMNS


def kind_schema(kind: str) -> T.StructType:
    """The declared schema of one delivery kind: ``ts`` as string, values as doubles."""
    cols = KIND_COLUMNS[kind]
    return T.StructType([T.StructField("ts", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in cols[1:]])


def read_csv_kind(spark: SparkSession, path: str, kind: str, infer: bool = False) -> DataFrame:
    """Rows of all CSV files under ``path`` of one kind; ``ts`` parsed to a UTC instant.

    With ``infer`` the column types are taken from the content instead of the declared
    schema, as a type-inferring CSV reader would.
    """
    reader = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
    if infer:
        return reader.option("inferSchema", True).csv(path)
    df = reader.schema(kind_schema(kind)).option("mode", "PERMISSIVE").option("nanValue", "NaN").csv(path)
    return df.withColumn("ts", F.col("ts").try_cast("timestamp"))
