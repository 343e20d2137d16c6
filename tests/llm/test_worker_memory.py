from pyspark.sql import functions as F

from gridsight.llm import near_copies


def test_texts_reach_python_in_small_batches(spark, monkeypatch):
    before, seen = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"), []

    @F.arrow_udf("long")
    def together(column):
        import pyarrow as pa

        return pa.array([len(column)] * len(column), pa.int64())

    def watched(df, checkpoint=near_copies.checkpoint):
        if "ArrowEvalPython" in df._jdf.queryExecution().optimizedPlan().toString():
            seen.append(spark.range(0, 5000, 1, 1).select(together("id").alias("n")).agg(F.max("n")).first()[0])
        return checkpoint(df)

    monkeypatch.setattr(near_copies, "checkpoint", watched)
    # made-up texts: two near copies, the rest unlike
    words = [f"word{i}" for i in range(80)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "more"])), (3, "another text of seven words in all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_copies.near_copies(docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 3}
    assert len(seen) > 1 and max(seen) <= near_copies.BATCH_ROWS
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
