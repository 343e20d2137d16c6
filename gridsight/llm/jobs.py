"""Jobs over the corpus tables ``documents``, ``embeddings`` and ``benchmark``.

Each takes the folder of the tables and returns one row per document (or per search hit).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.llm import byte_pairs, language, line_runs, near_copies, pieces, secrets, sharding, token_counts, vector_search, winnowing
from gridsight.session import new_output_dir
from gridsight.sources.tables import table_path

#: Tokenizer files by name, in the tokenizer folder.
TOKENIZER, PIECE_MODEL, WORD_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"

#: Nearest vectors listed for each query vector.
NEIGHBOURS = 20

#: Shards that the corpus is written to.
SHARDS = 40

#: Documents with more tokens than this don't fit the usual training window.
TOKEN_LIMIT = 512


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from a folder (default: ``TOKENIZER_DIR``), read where the job starts."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the usual training window."""
    definition = tokenizer_file(TOKENIZER, tokenizer_dir).decode()
    counted = token_counts.count_tokens(read(spark, tables_dir, "documents"), definition)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the plain ones by kind, and the spans of all."""
    found = secrets.find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("plain_secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in secrets.KINDS),
        F.sha2(joined("plain_secrets"), 256).alias("base_sha256"),
        joined("secrets").alias("spans"),
    )


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and its place there; shards are nearly equal in bytes."""
    placed = sharding.shard_documents(read(spark, tables_dir, "documents"), new_output_dir(spark, "slot-map"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and of which items."""
    found = winnowing.contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-copies of every document and the class's size."""
    return near_copies.near_copies(read(spark, tables_dir, "documents"))


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones, and the lines that were cut."""
    return line_runs.drop_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))


def neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding, by exact integer inner product."""
    vectors = vector_search.integer_vectors(read(spark, tables_dir, "embeddings"))
    found = vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), NEIGHBOURS)
    return found.select("query_id", "rank", "vec_id", "score")


def pieces_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as piece numbers, and whether they decode to the same text."""
    model = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = pieces.decode(pieces.encode(docs, model), model)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def byte_pairs_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to, to compare two encoders by."""
    definition = tokenizer_file(WORD_TOKENIZER, tokenizer_dir).decode()
    docs = read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = byte_pairs.decode(byte_pairs.encode(docs, definition).drop("text"), definition)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
