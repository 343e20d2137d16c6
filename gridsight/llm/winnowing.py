"""Find benchmark passages in training documents by winnowing.

Of every stretch of ``SHARED`` words, the smallest hash among its word k-grams is kept as
a fingerprint.  Equal stretches keep equal fingerprints, so a document that shares so many
words in a row with a benchmark item also shares a fingerprint with it.  Fingerprints are
joined, and around each hit the stretches themselves are compared.  An item of fewer words
counts as one stretch; then every k-gram of its length is a fingerprint.

All documents are screened by their fingerprints; where these lie is worked out only for
documents that have one in common with an item.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsight.operators.joins import checked_broadcast
from gridsight.session import checkpoint

#: Words that a document and an item must share in a row, and words per fingerprint.
SHARED = 10
GRAM = 5

#: A word: letters a-z, digits and everything beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: str | Column) -> Column:
    """The words of a text, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def _folded_words(text: str | Column) -> Column:
    """Words as in ``words`` but with all letters in lower case: faster, and equal words stay equal.

    The lower case of a Greek capital sigma depends on what follows, so both forms become one.
    """
    return F.regexp_extract_all(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")), F.lit(_WORD), F.lit(0))


def _starts(words: Column, length: int) -> Column:
    """Every position at which so many words begin."""
    return F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))


def _grams(words: Column, gram: int) -> Column:
    return F.transform(_starts(words, gram), lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(gram))))


def _fingerprints(words: Column, gram: int, window: int) -> Column:
    """The smallest k-gram hash of every ``window`` neighbouring k-grams, each once."""
    if window == 1:
        return F.array_distinct(_grams(words, gram))
    smallest = lambda hashes: F.transform(_starts(words, gram + window - 1), lambda i: F.array_min(F.slice(hashes, i + 1, window)))
    return F.array_distinct(_let(_grams(words, gram), smallest))


def _places(words: Column, gram: int, window: int) -> Column:
    """The (position, hash) of every k-gram that is a fingerprint."""

    def kept(hashes: Column) -> Column:
        near = lambda i: F.slice(hashes, i + 1, window)
        at = F.transform(_starts(words, gram + window - 1), lambda i: i + F.array_position(near(i), F.array_min(near(i))).cast("int") - 1)
        return F.transform(F.array_distinct(at), lambda p: F.struct(p.alias("at"), F.get(hashes, p).alias("hash")))

    return _let(_grams(words, gram), kept)


def _scheme(length: int) -> tuple[int, int]:
    """k-gram length and window for stretches of ``length`` words."""
    return (GRAM, length - GRAM + 1) if length == SHARED else (length, 1)


def _stretches(items: DataFrame, item: str, text: str) -> DataFrame:
    """(item, length, stretch): every stretch of the items' words, joined by blanks."""
    listed = items.select(F.col(item).alias("item"), words(text).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(SHARED))
    stretch = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.array_join(F.slice("words", i, length), " "))
    return listed.select("item", length.alias("length"), F.explode(stretch).alias("stretch")).distinct()


def _search(docs: DataFrame, items: DataFrame, key: str, text: str, item: str, item_text: str) -> tuple[DataFrame, DataFrame]:
    """(key, n_words) of every document, and (key, start, length, item) of the shared stretches."""
    stretches = checkpoint(_stretches(items, item, item_text))
    lengths = sorted(r.length for r in stretches.select("length").distinct().collect())  # at most SHARED values
    listed = lambda one: F.flatten(F.array(F.array().cast("array<struct<length:int,hash:bigint>>"), *map(one, lengths)))

    def fingerprints(folded: Column) -> Column:
        return listed(lambda n: F.transform(_fingerprints(folded, *_scheme(n)), lambda h: F.struct(F.lit(n).alias("length"), h.alias("hash"))))

    # a stretch's words are joined by blanks, so reading it as a text gives its words again
    known = stretches.select("stretch").distinct().select(F.inline(_let(_folded_words("stretch"), fingerprints))).distinct()
    known = checked_broadcast(checkpoint(known))

    described = _let(_folded_words(text), lambda w: F.struct(F.size(w).alias("n_words"), fingerprints(w).alias("marks")))
    marks = docs.select(key, described.alias("d")).select(key, "d.n_words", F.explode_outer("d.marks").alias("mark"))
    marks = marks.select(key, "n_words", F.col("mark.length").alias("length"), F.col("mark.hash").alias("hash"))
    found = marks.join(known.withColumn("known", F.lit(True)), ["length", "hash"], "left")
    screened = checkpoint(found.groupBy(key).agg(F.max("n_words").alias("n_words"), F.max("known").alias("known")))
    suspects = docs.select(key, text).join(checked_broadcast(screened.where("known").select(key)), key)

    def places(folded: Column) -> Column:
        of = lambda n: F.transform(_places(folded, *_scheme(n)), lambda f: F.struct(F.lit(n).alias("length"), f.hash.alias("hash"), f.at.alias("at")))
        return F.flatten(F.array(F.array().cast("array<struct<length:int,hash:bigint,at:int>>"), *map(of, lengths)))

    hits = suspects.select(key, F.inline(_let(_folded_words(text), places))).join(known, ["length", "hash"], "left_semi")

    # a fingerprint can belong to the stretches that begin at it or up to ``window`` - 1 words earlier
    earlier = F.when(F.col("length") == SHARED, SHARED - GRAM).otherwise(0)
    starts = hits.select(key, "length", F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - earlier), "at")).alias("start")).distinct()
    per_doc = checkpoint(starts.groupBy(key).agg(F.collect_list(F.struct("length", "start")).alias("starts")))

    def cut(all_words: Column) -> Column:
        return F.transform("starts", lambda s: F.struct(s.start.alias("start"), s.length.alias("length"), F.array_join(F.slice(all_words, s.start + 1, s.length), " ").alias("stretch")))

    candidates = suspects.join(per_doc, key).select(key, F.inline(_let(words(text), cut)))
    shared = candidates.join(checked_broadcast(stretches), ["length", "stretch"]).select(key, "start", "length", "item")
    return screened.select(key, F.greatest("n_words", F.lit(0)).cast("long").alias("n_words")), shared


def passages(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, start, length, item): every stretch of a document's words that an item holds as well.

    ``start`` counts words from 0.  Null and empty texts have no words.
    """
    return _search(docs, items, key, text, item, item_text)[1]


def contamination(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, n_words, n_hit, item_ids) of every document.

    ``n_hit`` counts the words that lie in a stretch shared with an item, ``item_ids``
    lists those items as strings in order.  Keys are unique; other columns are ignored.
    """
    counted, found = _search(docs, items, key, text, item, item_text)
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "length")), lambda s: F.sequence(s.start, s.start + s.length - 1)))
    per_doc = found.groupBy(key).agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("item_ids"),
    )
    return counted.join(per_doc, key, "left").select(
        key,
        F.coalesce("n_words", F.lit(0).cast("long")).alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
