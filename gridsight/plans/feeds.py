"""Jobs over the raw CSV deliveries: typed loads with a quarantine, schema inference,
and the feature table built from the CSV inputs instead of the Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.operators.current import current_balance
from gridsight.operators.features import feature_table
from gridsight.operators.joins import checked_broadcast
from gridsight.session import new_output_dir, use_utc
from gridsight.sources import feed, tables


def load_kind(spark: SparkSession, tables_dir: str, kind: str, out_dir: str | None = None) -> DataFrame:
    """Parse one kind of delivery, write typed rows and rejects, and return the typed rows.

    Typed rows go to ``{out_dir}/rows`` and rejected lines to ``{out_dir}/rejects`` (a new
    folder under the shared folder unless given); the result is read back from the
    written rows.
    """
    use_utc(spark)
    out_dir = out_dir or new_output_dir(spark, f"csv-{kind}")
    parsed = feed.parse_kind(tables.read_feed(spark, tables_dir), kind)
    feed.typed_rows(parsed, kind).write.mode("error").parquet(f"{out_dir}/rows")
    feed.rejects(parsed).write.mode("error").parquet(f"{out_dir}/rejects")
    return spark.read.parquet(f"{out_dir}/rows")


def csv_main_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed quarter-hour balance rows from the CSV deliveries (rejects written beside)."""
    return load_kind(spark, tables_dir, "main")


def csv_frequency_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed frequency readings from the CSV deliveries (rejects written beside)."""
    return load_kind(spark, tables_dir, "frequency")


def csv_indicator_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed minute indicator rows from the CSV deliveries (rejects written beside)."""
    return load_kind(spark, tables_dir, "indicator")


def csv_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of all kinds that cannot be parsed, with the reason."""
    use_utc(spark)
    lines = tables.read_feed(spark, tables_dir)
    out = None
    for kind in feed.KIND_COLUMNS:
        r = feed.rejects(feed.parse_kind(lines, kind))
        out = r if out is None else out.unionByName(r)
    return out


def csv_schema_inference_job(spark: SparkSession, tables_dir: str, kind: str = "main") -> DataFrame:
    """Deliveries of one kind loaded with column types inferred from their content.

    The latest deliveries' data lines of valid-header files are landed as text in the
    shared folder and read back by Spark's CSV reader with ``inferSchema``; columns are
    named from the header.  Junk in a numeric column makes it a string column, as a
    type-inferring CSV reader does.
    """
    use_utc(spark)
    parsed = feed.parse_kind(tables.read_feed(spark, tables_dir), kind)
    out_dir = new_output_dir(spark, f"csv-infer-{kind}")
    # the reader takes the number of columns from the first line, so lines with another number stay out
    whole = parsed.where(F.coalesce("reason", F.lit("")) != "field_count")
    lines = whole.select(F.regexp_replace("text", "\r$", "").alias("value"))
    lines.write.mode("error").text(out_dir)
    inferred = spark.read.csv(out_dir, header=False, inferSchema=True, enforceSchema=False)
    names = feed.KIND_COLUMNS[kind]
    return inferred.toDF(*[names[i] if i < len(names) else f"extra_{i}" for i in range(len(inferred.columns))])


def csv_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(current balance rows, frequency readings, indicator rows) built from the CSV feed.

    Area ids come from ``grid_areas`` by code (unknown codes drop out).  A balance row's
    publication time is its delivery's landing time, so the latest delivery wins per
    (area_id, ts); of those that landed together, the last file name and line do.
    """
    use_utc(spark)
    lines = tables.read_feed(spark, tables_dir)
    codes = checked_broadcast(tables.read_areas(spark, tables_dir).select("area_code", "area_id"))
    parsed = {k: feed.parse_kind(lines, k).where(F.col("reason").isNull()).join(codes, "area_code") for k in feed.KIND_COLUMNS}
    main = parsed["main"].select("area_id", "ts", F.col("landed_at").alias("published_at"), "file_name", "line_no", *feed.KIND_COLUMNS["main"][1:])
    freq = parsed["frequency"].select("area_id", "ts", "va", "file_name", "line_no")
    ind = parsed["indicator"].select("area_id", "ts", "indicator")
    return current_balance(main).drop("file_name", "line_no"), freq, ind


def csv_feature_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter-hour feature table computed from the CSV deliveries; written beside the rejected lines, then read back."""
    cur, freq, ind = csv_inputs(spark, tables_dir)
    table = feature_table(cur, freq, ind, tables.area_zones(spark, tables_dir))
    out_dir = new_output_dir(spark, "csv-features")
    table.write.mode("error").parquet(f"{out_dir}/rows")
    csv_rejects_job(spark, tables_dir).write.mode("error").parquet(f"{out_dir}/rejects")
    return spark.read.parquet(f"{out_dir}/rows")
