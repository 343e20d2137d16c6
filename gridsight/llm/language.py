"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text, per language and hash bucket; Spark
adds the counts up.  The matrix of log probabilities has one row per language and one
column per bucket, so its size doesn't depend on the corpus, and it is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash buckets; n-grams of one to three characters are counted.
BUCKETS = 1 << 16
MAX_GRAM = 3
#: Languages that a model can hold; training fails beyond, so the matrix stays below 256 MB.
MAX_LANGUAGES = 1000
UNDETERMINED = "und"


def grams(text: str) -> np.ndarray:
    """The hash bucket of every n-gram of a text in lower case, with a blank before and after it."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    buckets, mixed = [], np.zeros(len(codes), np.uint32)
    for n in range(1, MAX_GRAM + 1):
        mixed = (mixed[: len(codes) - n + 1] * np.uint32(0x9E3779B1)) ^ codes[n - 1 :]
        spread = mixed * np.uint32(0x85EBCA6B)
        buckets.append((spread ^ (spread >> np.uint32(15))) & np.uint32(BUCKETS - 1))
    return np.concatenate(buckets)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, and their log priors and log probabilities of the buckets."""

    languages: list[str]
    priors: np.ndarray
    logs: np.ndarray  # (languages, buckets)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0 without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        found, counts = np.unique(grams(text), return_counts=True) if len(text) < 2000 else _dense_counts(text)
        scores = self.priors + self.logs[:, found] @ counts
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def _dense_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(grams(text), minlength=BUCKETS)
    found = counts.nonzero()[0]
    return found, counts[found]


def train(docs: DataFrame, *, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Fit a model on all rows of ``docs`` that have a text and a language.

    Other columns are ignored.  Without any such row the model has no language and
    predicts ``und`` for every text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            for t, name in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                if name not in sums:
                    sums[name], rows[name] = np.zeros(BUCKETS, np.int64), 0
                    if len(sums) > MAX_LANGUAGES:
                        raise ValueError(f"more than {MAX_LANGUAGES} languages")
                sums[name] += np.bincount(grams(t), minlength=BUCKETS)
                rows[name] += 1
        for name, total in sums.items():
            found = total.nonzero()[0]
            columns = [pa.array([name] * (len(found) + 1)), pa.array([-1, *found], pa.int32()), pa.array([rows[name], *total[found]], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sums = labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    per_language = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("counts"))
    rows = sorted(per_language.limit(MAX_LANGUAGES + 1).collect(), key=lambda r: r.lang)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    priors, logs = np.zeros(len(rows)), np.zeros((len(rows), BUCKETS), np.float32)
    for i, row in enumerate(rows):
        (_, priors[i]), *counts = row.counts
        seen = np.full(BUCKETS, smoothing)
        seen[[b for b, _ in counts]] += [n for _, n in counts]
        logs[i] = np.log(seen / seen.sum())
    return LanguageModel([r.lang for r in rows], np.log(priors / priors.sum()) if len(rows) else priors, logs)


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` (string) and ``lang_score`` (0 to 1); columns of these names are replaced.

    Only the text decides.  A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    found = docs.select(*kept, predict(text).alias("_found"))
    return found.select(*kept, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("lang_score"))
