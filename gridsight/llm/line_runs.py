"""Delete runs of lines that repeat earlier ones, across a corpus.

The lines of all documents form sequences of line numbers.  Prefix doubling sorts their
suffixes: suffixes ranked by their first n lines are ranked by their first 2n lines through
the pair of ranks at a place and n lines further on.  Suffixes with a common beginning lie
side by side in that order, and such an interval is a repeated run.  The run's first
occurrence stays; its later copies are deleted.

Only runs of at least ``MIN_WORDS`` words count, so short lines that many texts share stay.
No run needs more lines than that to reach its length, which bounds the rounds of doubling.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.session import checkpoint

MIN_WORDS = 50


def _windows(words: np.ndarray, least: int) -> list[tuple[int, int]]:
    """The shortest runs of at least ``least`` words from each line on and up to each line.

    Every longer run is made up of these, so it repeats exactly if they do.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(words))
    ends = np.searchsorted(total, total[:-1] + least)
    starts = np.searchsorted(total, total[1:] - least, side="right") - 1
    onward = {(a, b - a) for a, b in zip(lines.tolist(), ends.tolist()) if b <= len(words)}
    return sorted(onward | {(a, b + 1 - a) for a, b in zip(starts.tolist(), lines.tolist()) if a >= 0})


def _ranked(pairs: DataFrame) -> DataFrame:
    """Number the distinct (rank, next) pairs in their order; the numbers have gaps."""
    in_order = pairs.distinct().repartitionByRange("rank", "next").sortWithinPartitions("rank", "next")
    return checkpoint(in_order.withColumn("new", F.monotonically_increasing_id()))


def repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(key, lines): for each document with such lines, the numbers of those that repeat earlier ones.

    A line repeats if it lies in a run of lines with at least ``min_words`` words together
    that also begins earlier in the corpus, in a document with a smaller key or further up
    in the same one.  Lines are compared without blanks around them; lines without a word are
    passed over and never listed.  Keys are unique and not null.
    """

    @F.arrow_udf("array<struct<start:int,length:int>>")
    def windows(words: pa.Array) -> pa.Array:
        rows = [[{"start": a, "length": n} for a, n in _windows(np.array(w), min_words)] for w in words.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))

    lines = docs.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line", "content"))
    lines = lines.select("doc", "line", F.trim(F.regexp_replace("content", r"\s+$", "")).alias("content"))
    # two hashes name a line; as a pair of ranks they are its first rank
    named = lines.select(
        "doc", "line", F.regexp_count("content", F.lit(r"\S+")).alias("words"), F.xxhash64("content").alias("rank"), F.hash("content").cast("long").alias("next")
    ).where("words > 0")
    named = checkpoint(named)
    shared = named.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1").select("rank", "next")
    order = _ranked(shared)

    # lines that occur once end every repeated run, so they cut the documents into stretches
    numbered = named.join(order, ["rank", "next"], "left").groupBy("doc").agg(
        F.array_sort(F.collect_list(F.struct("line", "words", F.col("new").alias("rank")))).alias("lines")
    ).where(F.exists("lines", lambda x: x.rank.isNotNull()))
    stretches = numbered.select("doc", F.explode(_cut("lines")).alias("lines")).select(
        "doc", F.col("lines.line").alias("line"), F.col("lines.words").alias("words"), F.col("lines.rank").alias("ranks")
    )
    long_enough = F.aggregate("words", F.lit(0), lambda a, w: a + w) >= min_words
    state = checkpoint(stretches.where(long_enough).withColumn("windows", windows("words")).drop("words").withColumn("id", F.monotonically_increasing_id()))

    runs, reach = [], 1
    while True:
        # a run of up to 2 * reach lines is named by the ranks of its first and of its last ``reach`` lines
        here = F.filter("windows", lambda w: (w.length >= reach) & (w.length < 2 * reach))
        run = F.transform(here, lambda w: F.struct(
            w.length.alias("length"),
            F.get("ranks", w.start).alias("rank"),
            F.get("ranks", w.start + w.length - reach).alias("next"),
            F.get("line", w.start).alias("first"),
            F.slice("line", w.start + 1, w.length).alias("lines"),
        ))
        runs.append(state.select("doc", F.inline(run)))
        if not state.where(F.exists("windows", lambda w: w.length >= 2 * reach)).limit(1).count():
            break
        ahead = F.transform("ranks", lambda r, i: F.struct(i.alias("at"), r.alias("rank"), F.coalesce(F.get("ranks", i + reach), F.lit(-1)).alias("next")))
        suffixes = state.select("id", F.inline(ahead))
        ranks = suffixes.join(_ranked(suffixes.select("rank", "next")), ["rank", "next"]).groupBy("id").agg(
            F.array_sort(F.collect_list(F.struct("at", "new"))).getField("new").alias("ranks")
        )
        state = checkpoint(state.drop("ranks").join(ranks, "id"))
        reach *= 2

    repeated = None
    for some in runs:
        first = some.groupBy("length", "rank", "next").agg(F.min(F.struct("doc", "first")).alias("origin"), F.count("*").alias("n")).where("n > 1")
        later = some.join(first, ["length", "rank", "next"]).where(F.struct("doc", "first") > F.col("origin")).select("doc", "lines")
        repeated = later if repeated is None else repeated.unionByName(later)
    return repeated.groupBy("doc").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("lines")).withColumnRenamed("doc", key)


def _cut(lines: str):
    """The stretches of neighbouring lines that have a rank."""

    @F.arrow_udf("array<struct<line:array<int>,words:array<int>,rank:array<bigint>>>")
    def cut(column: pa.Array) -> pa.Array:
        out = []
        for row in column.to_pylist():
            stretches, open_ = [], False
            for x in row:
                if x["rank"] is None:
                    open_ = False
                    continue
                if not open_:
                    stretches.append({"line": [], "words": [], "rank": []})
                    open_ = True
                for name, value in x.items():
                    stretches[-1][name].append(value)
            out.append(stretches)
        kind = pa.struct([("line", pa.list_(pa.int32())), ("words", pa.list_(pa.int32())), ("rank", pa.list_(pa.int64()))])
        return pa.array(out, pa.list_(kind))

    return cut(lines)


def drop_repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, and with their numbers in ``dropped_lines``.

    All rows and other columns are kept.  A text of which nothing is left is empty; a null
    text stays null.  A column named ``dropped_lines`` is replaced.
    """

    @F.arrow_udf("string")
    def remaining(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows.to_pylist():
            if row is not None:
                gone = set(row["dropped"])
                row = "\n".join(line for i, line in enumerate(row["text"].split("\n")) if i not in gone)
            out.append(row)
        return pa.array(out, pa.string())

    found = repeated_lines(docs, key=key, text=text, min_words=min_words).withColumnRenamed("lines", "dropped_lines")
    joined = docs.drop("dropped_lines").join(found, key, "left")
    changed = F.when(F.col("dropped_lines").isNotNull(), F.struct(F.col(text).alias("text"), F.col("dropped_lines").alias("dropped")))
    result = joined.withColumn(text, F.coalesce(remaining(changed), text))
    return result.withColumn("dropped_lines", F.coalesce("dropped_lines", F.array().cast("array<int>"))).select(*docs.drop("dropped_lines").columns, "dropped_lines")
