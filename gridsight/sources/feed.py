"""Parsing raw CSV deliveries held as lines (``feed_lines``).

A delivery is one file of one area and kind (``main``, ``frequency`` or ``indicator``).
Only the latest delivery of each file name counts.  Each line loses a trailing carriage
return and line 1 a leading byte-order mark; empty lines are skipped.  A file whose
header (fields trimmed) is not the expected one gives no rows.  A data line is good when
it has exactly the header's number of fields (CSV quoting honoured), its trimmed ``ts``
reads as ``YYYY-MM-DD HH:MM:SS[.f]+HH:MM`` or ``YYYY-MM-DDTHH:MM:SS[.f]Z``, and every
other trimmed field is empty or ``NaN`` (null) or a decimal number.  Other data lines are
rejected with the first failing reason: ``field_count``, ``bad_timestamp``, ``bad_number``.

Everything runs as column expressions on the lines, partitioned as the lines are; only
the per-file latest-delivery and header checks aggregate, over one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsight.operators.joins import checked_broadcast
from gridsight.schema import CSV_MAIN_MEASURES

# Header columns of each delivery kind, in file order.
KIND_COLUMNS = {
    "main": ["ts", *CSV_MAIN_MEASURES],
    "frequency": ["ts", "va"],
    "indicator": ["ts", "indicator"],
}

# A quoted CSV field ("" escapes a quote); an unterminated quote runs to the end of the line.
# A field is quoted only if it begins with the quote.
_QUOTED = r'(^|,)"(?:[^"]++|"")*+(?:"|$)'
_TS_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{2}:[0-9]{2}$"
_TS_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Lines of the latest delivery (largest ``landed_at``) of each file name."""
    files = feed.select("file_name", "file_id", "landed_at").distinct()
    latest = files.groupBy("file_name").agg(F.max(F.struct("landed_at", "file_id")).alias("_l")).select(
        F.col("_l.file_id").alias("file_id")
    )
    return feed.join(checked_broadcast(latest), "file_id", "left_semi")


def clean_text(text: Column, line_no: Column) -> Column:
    """The line without a trailing carriage return, and without a byte-order mark on line 1."""
    no_cr = F.regexp_replace(text, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\\x{FEFF}", "")).otherwise(no_cr)


def field_count(text: Column) -> Column:
    """Number of CSV fields of a line, commas inside quoted fields not counting."""
    return F.size(F.split(F.regexp_replace(text, _QUOTED, "$1Q"), ",", -1))


def _fields(text: Column, n: int) -> Column:
    schema = ", ".join(f"f{i} string" for i in range(n))
    return F.from_csv(text, schema, {"mode": "PERMISSIVE"})


def parse_kind(feed: DataFrame, kind: str) -> DataFrame:
    """All non-empty data lines of valid-header files of one kind, parsed.

    Columns: area_code, file_name, line_no, kind, text (as stored), landed_at, reason (null
    for a good line), ts and the kind's value columns (null on rejected lines).
    """
    columns = KIND_COLUMNS[kind]
    n = len(columns)
    lines = latest_deliveries(feed.where(F.col("kind") == kind)).withColumn("_t", clean_text(F.col("text"), F.col("line_no")))
    header = lines.where(F.col("line_no") == 1).select("file_id", field_count(F.col("_t")).alias("_n"), _fields(F.col("_t"), n).alias("_h"))
    same = [F.trim(F.col(f"_h.f{i}")) == F.lit(c) for i, c in enumerate(columns)]
    ok = F.col("_n") == n
    for cond in same:
        ok = ok & F.coalesce(cond, F.lit(False))
    valid_files = header.where(ok).select("file_id")
    data = lines.where((F.col("line_no") > 1) & (F.col("_t") != "")).join(checked_broadcast(valid_files), "file_id", "left_semi")
    # one array holds a line's trimmed fields, so every check reads it instead of the line
    split = data.withColumn("_n", field_count(F.col("_t"))).withColumn("_s", _fields(F.col("_t"), n))
    parsed = split.withColumn("_f", F.array(*[F.trim(F.col(f"_s.f{i}")) for i in range(n)]))
    ts = F.get("_f", F.lit(0))
    ts_val = F.when(ts.rlike(_TS_LOCAL) | ts.rlike(_TS_UTC), ts.try_cast("timestamp"))
    missing = lambda v: v.isNull() | (v == "") | (v == "NaN")
    numbers_ok = F.forall(F.slice("_f", 2, n - 1), lambda v: missing(v) | v.rlike(_NUMBER))
    reason = (
        F.when(F.col("_n") != n, "field_count")
        .when(ts_val.isNull(), "bad_timestamp")
        .when(~numbers_ok, "bad_number")
    )
    numbers = F.transform(F.slice("_f", 2, n - 1), lambda v: F.when(~missing(v), v.try_cast("double")))
    good = F.col("reason").isNull()
    return parsed.select(
        "area_code",
        "file_name",
        "line_no",
        F.lit(kind).alias("kind"),
        "text",
        "landed_at",
        reason.alias("reason"),
        F.when(reason.isNull(), ts_val).alias("ts"),
        numbers.alias("_v"),
    ).select("*", *[F.when(good, F.get("_v", F.lit(i))).alias(c) for i, c in enumerate(columns[1:])]).drop("_v")


def typed_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """Good lines as typed rows: area_code, file_name, line_no, ts and the kind's values."""
    return parsed.where(F.col("reason").isNull()).select("area_code", "file_name", "line_no", *KIND_COLUMNS[kind])


def rejects(parsed: DataFrame) -> DataFrame:
    """Rejected lines: file_name, line_no, kind, reason and text as stored."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "kind", "reason", "text")
