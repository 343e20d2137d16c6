"""Row positions and row lags on long ordered series without a single-task window.

A plain ``lag().over(Window.partitionBy(area).orderBy(ts))`` sends each area's whole
history to one task, and an unpartitioned window sends the whole table to one task.
Here ordered work is split into bounded blocks instead:

1. rows are grouped into *blocks*, a coarse key that never decreases along the order
   (for example the UTC day of ``ts``);
2. rows per block are counted, and a running total over that small count table gives
   each block's starting position;
3. a ``row_number`` inside each block plus its offset gives the exact position.

Lags then run on fixed-size position blocks, each carrying a copy of the last rows of
the previous block (a halo), so every window task holds at most ``block_rows + halo``
rows however large one key grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    block: Column,
    out: str = "pos",
    total: str | None = None,
) -> DataFrame:
    """Add ``out``, the 0-based position of each row in ``order`` within ``keys``.

    ``block`` must be non-decreasing along ``order`` within each key; ``order`` must be
    unique within each key.  Windows partition by (keys, block) only.  With ``total``,
    also add the key's row count under that name.
    """
    blk = "_blk"
    tagged = df.withColumn(blk, block)
    counts = tagged.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_n").over(Window.partitionBy(*keys)).alias(total)] if total else []
    offsets = counts.select(*keys, blk, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"), *extra)
    inner = Window.partitionBy(*keys, blk).orderBy(*order)
    return (
        tagged.join(offsets, [*keys, blk])
        .withColumn(out, F.col("_off") + F.row_number().over(inner) - 1)
        .drop(blk, "_off")
    )


def blocked_lags(
    df: DataFrame,
    keys: list[str],
    pos: str,
    lags: dict[str, tuple[str, int]],
    block_rows: int = 4096,
) -> DataFrame:
    """Add lag columns ``{name: (source column, k)}``: the value ``k`` positions earlier.

    ``pos`` is a dense 0-based position within ``keys`` (see :func:`positions`).  Rows are
    cut into blocks of ``block_rows`` positions; the last ``max k`` rows of each block are
    also copied into the next block, so every lag is found inside one block.
    """
    max_lag = max(k for _, k in lags.values())
    if block_rows <= max_lag:
        raise ValueError("block_rows must exceed the largest lag")
    own = F.floor(F.col(pos) / block_rows)
    in_halo = F.pmod(F.col(pos), F.lit(block_rows)) >= block_rows - max_lag
    copies = F.when(in_halo, F.array(F.struct(own.alias("b"), F.lit(True).alias("o")), F.struct((own + 1).alias("b"), F.lit(False).alias("o")))).otherwise(
        F.array(F.struct(own.alias("b"), F.lit(True).alias("o")))
    )
    spread = df.withColumn("_copy", F.explode(copies)).select("*", F.col("_copy.b").alias("_b"), F.col("_copy.o").alias("_own")).drop("_copy")
    w = Window.partitionBy(*keys, "_b").orderBy(pos)
    lagged = spread.select("*", *[F.lag(src, k).over(w).alias(name) for name, (src, k) in lags.items()])
    return lagged.where(F.col("_own")).drop("_b", "_own")


def contiguous_folds(df: DataFrame, order: list[str], block: Column, n_folds: int = 3, out: str = "fold") -> DataFrame:
    """Cut all rows, in ``order``, into ``n_folds`` contiguous unshuffled folds.

    With n rows the first ``n mod n_folds`` folds hold ``ceil(n / n_folds)`` rows and the
    rest ``floor(n / n_folds)``.  Positions come from :func:`positions` with no key, so
    only the per-block count table is ordered globally.
    """
    with_pos = positions(df.withColumn("_all", F.lit(0)), ["_all"], order, block, out="_pos", total="_total").drop("_all")
    base = F.floor(F.col("_total") / n_folds)
    extra = F.col("_total") - base * n_folds
    big = base + 1
    # rows in the first `extra` folds hold `big` rows each, the rest `base` rows
    fold = F.when(F.col("_pos") < extra * big, F.floor(F.col("_pos") / big)).otherwise(
        extra + F.floor((F.col("_pos") - extra * big) / F.greatest(base, F.lit(1)))
    )
    return with_pos.withColumn(out, fold.cast("int")).drop("_total", "_pos")
