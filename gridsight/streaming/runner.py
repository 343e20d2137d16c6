"""Running a file stream into a ``foreachBatch`` merge until all present files are read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridsight.session import is_file


def run_file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    handle: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    name: str | None = None,
) -> None:
    """Stream the Parquet files at ``source`` through ``handle(batch, batch_id)``.

    Runs with an available-now trigger: every file present at the start is processed,
    ``files_per_batch`` at a time, then the query stops.  Progress is kept in
    ``checkpoint_dir``, so a rerun resumes after the last committed micro-batch.

    Every micro-batch costs a merge into what is stored.  With None, all files that have come
    since the last run are one micro-batch, so a backlog of many files costs one merge.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, source):
        # A single-file table: watch its folder, admitting only that file name.
        folder, name_only = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name_only)
        source = folder
    stream = reader.parquet(source)

    def once_read(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # handlers use a batch several times
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(once_read).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
