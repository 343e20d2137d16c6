"""Clean a corpus for training: one stage after the other, each written before the next begins.

``run(spark, tables_dir)`` takes the tables ``documents`` and ``benchmark`` and returns the
documents that are left, encoded to pieces.  A stage is a function of (spark, docs,
tables_dir).  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.llm import language, line_runs, near_copies, pieces, winnowing
from gridsight.llm.jobs import PIECE_MODEL, read, tokenizer_file
from gridsight.session import new_output_dir

#: Predictions with a lower posterior probability are no decision for a language.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language can't be told."""
    found = language.identify(docs, language.train(docs))
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= LEAST_SCORE)
    return found.where(known).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that repeat earlier ones out of the texts; drop documents of which nothing is left."""
    rest = line_runs.drop_repeated_lines(docs)
    emptied = (F.size("dropped_lines") > 0) & ~F.col("text").rlike(r"\S")
    kept = rest.where(F.col("text").isNull() | ~emptied)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.size("dropped_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-copies."""
    copies = near_copies.near_copies(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    hit = winnowing.passages(docs, read(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece numbers of every text as ``piece_ids``."""
    return pieces.encode(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, folder = read(spark, tables_dir, "documents"), new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
