"""Find near-copies by BagMinHash signatures over weighted word shingles.

A text is a bag of shingles of five words, each weighted by how often it occurs.  Every
shingle owns Poisson processes, one per layer of its weight: (0, 1], (1, 2], (2, 4] and so
on.  An event has a time, a weight and a signature slot, all drawn from the shingle's hash,
and a slot keeps the earliest event that lies below the shingle's weight.  Two bags agree in
a slot with the probability of their weighted Jaccard similarity.  Heavy shingles share
their processes' lower layers with light ones, so the work hardly grows with the weights.

Signatures are cut into bands.  Texts that agree in a band are compared exactly, but never
all with all: each is compared with one hub per band, and what links is joined to classes.
What two texts share with their hub, how many of their shingles no other text has, and a
bitmap of their shingles' hashes bound what they can share with each other.  Only members of
different classes in one band whose bounds reach the limit are compared again, so no link is lost.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.llm.components import components, nearby_labels
from gridsight.operators.joins import checked_broadcast
from gridsight.session import checkpoint, rows_per_batch

SHINGLE_WORDS = 5
SIMILAR = 0.8
#: 20 bands of 5 slots: a pair with similarity 0.8 shares a band with a probability of 0.9996.
BANDS, BAND_SLOTS = 20, 5
SLOTS = BANDS * BAND_SLOTS
#: Bits of the bitmap of a text's shingles.  Texts with more shingles fill it, and are then compared more often.
MARKS = 2048
#: Texts, or pairs of them, that a Python worker is given at once.
BATCH_ROWS = 1000

_WORD = re.compile(r"\w+")
_U = np.uint64


class _WordHashes(dict):
    """Word -> 64-bit hash, remembered for words met before."""

    def __missing__(self, word: str) -> int:
        if len(self) > 20_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_HASHES = _WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's shingles in order, and how often each occurs.

    A text of fewer words has one shingle, all of them; one without words has none.
    """
    found = _WORD.findall(text.lower()) if text else []
    if not found:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    words = np.fromiter(map(_HASHES.__getitem__, found), _U, len(found))
    n = min(SHINGLE_WORDS, len(words))
    shingles = np.full(len(words) - n + 1, _U(n))
    for i in range(n):
        shingles = _mix(shingles * _U(0x9E3779B97F4A7C15) + words[i : len(words) - n + 1 + i])
    return np.unique(shingles, return_counts=True)


def common_weight(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """How many shingles two bags share, each as often as both have it."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    return int(np.minimum(a[1][i], b[1][j]).sum())


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags."""
    common = common_weight(a, b)
    total = int(a[1].sum() + b[1].sum()) - common
    return common / total if total else 1.0


def signature(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The earliest event of each slot, for a bag that isn't empty."""
    seeds, low, high, limit = [shingles], [np.zeros(len(shingles))], [np.ones(len(shingles))], [weights]
    layer = 1
    while (heavy := weights > layer).any():  # the next layer of weight, twice as wide as all before
        seeds.append(_mix(shingles[heavy] + _U(layer)))
        low.append(np.full(heavy.sum(), float(layer)))
        high.append(np.full(heavy.sum(), 2.0 * layer))
        limit.append(weights[heavy])
        layer *= 2
    all_seeds, all_low, all_high, all_limit = map(np.concatenate, (seeds, low, high, limit))
    until = SLOTS * (np.log(SLOTS) + 6) / weights.sum()  # by then, events fill all slots but in one of 400 cases
    while True:
        times = np.full(SLOTS, np.inf)
        seed, bottom, top, most, clock = all_seeds, all_low, all_high, all_limit, np.zeros(len(all_seeds))
        event = 0
        while len(seed):
            # the next few events of each process; a sum is always taken in the order of events
            some = 1 if not event else max(2, int(2 * until * (top - bottom).max()))
            draws = _mix(seed[:, None] + _U(0x9E3779B97F4A7C15) * np.arange(3 * event + 1, 3 * (event + some) + 1, dtype=_U))
            gaps = -np.log(((draws[:, 0::3] >> _U(11)).astype(np.float64) + 0.5) * 2.0**-53) / (top - bottom)[:, None]
            gaps[:, 0] += clock
            at = np.cumsum(gaps, axis=1)
            weight = bottom[:, None] + (top - bottom)[:, None] * ((draws[:, 1::3] >> _U(11)).astype(np.float64) * 2.0**-53)
            good = (at <= until) & (weight < most[:, None])
            np.minimum.at(times, (draws[:, 2::3][good] % _U(SLOTS)).astype(np.int64), at[good])
            going = at[:, -1] <= until
            seed, bottom, top, most, clock = seed[going], bottom[going], top[going], most[going], at[going, -1]
            event += some
        if np.isfinite(times).all():
            return times
        until *= 2


def _digest(data: np.ndarray | str) -> str:
    return xxhash.xxh3_128_hexdigest(data if isinstance(data, str) else data.tobytes())


def fingerprints(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, bag, bands): a digest that equal bags share, and one hash per band of the signature.

    Texts without a word are told apart by their characters and have no bands.
    """

    @F.arrow_udf("bag string, bands array<bigint>")
    def describe(texts: pa.Array) -> pa.Array:
        bags, bands = [], []
        for t in (x.as_py() for x in texts):
            shingles, weights = bag(t)
            if len(shingles):
                bags.append(_digest(np.concatenate([shingles, weights.astype(_U)])))
                slots = signature(shingles, weights).reshape(BANDS, BAND_SLOTS)
                bands.append([xxhash.xxh64_intdigest(row.tobytes(), i) - (1 << 63) for i, row in enumerate(slots)])
            else:
                bags.append("text " + _digest(t))
                bands.append([])
        return pa.StructArray.from_arrays([pa.array(bags, pa.string()), pa.array(bands, pa.list_(pa.int64()))], ["bag", "bands"])

    return docs.where(F.col(text).isNotNull()).select(key, describe(text).alias("f")).select(key, "f.bag", "f.bands")


def described(rows: DataFrame) -> DataFrame:
    """A checkpoint of rows that a function of this module works out from texts, a few at a time."""
    with rows_per_batch(rows.sparkSession, BATCH_ROWS):
        return checkpoint(rows)


def marks(shingles: np.ndarray) -> np.ndarray:
    """A bitmap in 64-bit numbers: every shingle sets the bit of its hash."""
    bits = np.zeros(MARKS, np.uint8)
    bits[(shingles % _U(MARKS)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def own_shingles(texts: DataFrame) -> DataFrame:
    """(rep, size, marks, unmarked, own) of (rep, text).

    ``size`` is how many shingles a text has, ``marks`` their bitmap, ``unmarked`` how many more
    they are than the bitmap's bits, and ``own`` how many no other text has.
    """

    @F.arrow_udf("size long, marks array<long>, unmarked long, shingles array<long>")
    def describe(column: pa.Array) -> pa.Array:
        bags = [bag(t.as_py()) for t in column]
        ends = np.cumsum([0, *(len(shingles) for shingles, _ in bags)], dtype=np.int32)
        flat = np.concatenate([np.zeros(0, _U), *(shingles for shingles, _ in bags)]).view(np.int64)
        sizes = np.array([weights.sum() for _, weights in bags], np.int64)
        bitmaps = [marks(shingles) for shingles, _ in bags]
        unmarked = sizes - np.array([np.bitwise_count(m.view(_U)).sum() for m in bitmaps], np.int64)
        columns = [pa.array(sizes), pa.array(bitmaps, pa.list_(pa.int64())), pa.array(unmarked), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]
        return pa.StructArray.from_arrays(columns, ["size", "marks", "unmarked", "shingles"])

    bags = described(texts.dropDuplicates(["rep"]).select("rep", describe("text").alias("d")).select("rep", "d.*"))
    holders = bags.select("rep", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("rep").alias("rep"), F.count("*").alias("n"))
    own = holders.where("n = 1").groupBy("rep").agg(F.count("*").alias("own"))
    return checkpoint(bags.drop("shingles").join(own, "rep", "left").withColumn("own", F.coalesce("own", F.lit(0))))


def near_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """(key, class_id, class_size): each document's class of near-copies, named by its smallest key.

    Two documents are linked if the weighted Jaccard similarity of their five-word shingles
    is at least ``similar``; a class is everything that links connect.  Letter case,
    punctuation and white space don't matter.  A null text is in a class of its own; texts
    without words share one only if they are equal.  Keys are integers; rows with equal keys are
    copies of one document, which are all returned but count once.
    """
    known = described(fingerprints(docs, key=key, text=text).withColumnRenamed(key, "doc"))
    # equal bags are one text from here on
    texts = known.groupBy("bag").agg(F.min("doc").alias("rep"))
    members = checkpoint(known.select("doc", "bag").join(texts, "bag").select("doc", "rep"))
    own_bands = known.join(members.where("doc = rep").select("doc"), "doc", "left_semi")
    bands = own_bands.select(F.col("doc").alias("rep"), F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    bands = checkpoint(bands.join(shared, "band"))

    wanted = docs.select(F.col(key).alias("rep"), F.col(text).alias("text"))
    compared_texts = checkpoint(wanted.join(checked_broadcast(bands.select("rep").distinct()), "rep"))

    @F.arrow_udf("common long, similarity double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        known_bag = lru_cache(maxsize=64)(bag)  # a hub's text comes many times
        both = ((known_bag(a.as_py()), known_bag(b.as_py())) for a, b in zip(left, right))
        found = [(common_weight(*two), similarity(*two)) for two in both]
        return pa.StructArray.from_arrays([pa.array([c for c, _ in found], pa.int64()), pa.array([s for _, s in found], pa.float64())], ["common", "similarity"])

    def compared(pairs: DataFrame) -> DataFrame:
        """(a, b, common, similarity) of each distinct pair (a, b)."""
        side = lambda name: compared_texts.select(F.col("rep").alias(name), F.col("text").alias(f"{name}_text"))
        both = pairs.distinct().join(side("b"), "b").join(side("a"), "a")
        return described(both.select("a", "b", compare("a_text", "b_text").alias("c")).select("a", "b", "c.*"))

    def undecided(labels: DataFrame) -> DataFrame:
        """(band, rep, label) of the bands whose members aren't all of one class yet."""
        now = bands.join(labels.withColumnRenamed("node", "rep"), "rep", "left").withColumn("label", F.coalesce("label", "rep"))
        several = now.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
        return now.join(several.select("band"), "band")

    alike = F.col("similarity") >= similar
    # first, every text meets any one text of each of its bands
    hubs = bands.groupBy("band").agg(F.min(F.struct(F.xxhash64("rep", "band"), "rep")).alias("hub")).select("band", F.col("hub.rep").alias("b"))
    links = compared(bands.join(hubs, "band").where("rep != b").select(F.col("rep").alias("a"), "b")).where(alike).select("a", "b")
    # then, where that leaves several classes, the text with the fewest shingles of its own
    left = checkpoint(undecided(nearby_labels(links)).select("band", "rep"))
    shapes = own_shingles(compared_texts.join(left.select("rep").distinct(), "rep", "left_semi"))
    left = left.join(shapes.select("rep", "size", "own"), "rep")
    hubs = left.groupBy("band").agg(F.min(F.struct(F.col("own") / F.col("size"), "rep")).alias("hub")).select("band", F.col("hub.rep").alias("hub"))
    left = checkpoint(left.join(hubs, "band"))
    met = compared(left.where("rep != hub").select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    links = links.unionByName(met.where(alike).select("a", "b"))
    labels = components(links)

    # a pair shares at most the lesser of what each shares with the hub, and the lesser of what each shares with others only
    with_hub = left.join(met.select(F.col("a").alias("rep"), F.col("b").alias("hub"), "common"), ["rep", "hub"], "left")
    known_parts = with_hub.where(F.col("size") - F.col("own") >= similar * F.col("size") - 1).select(
        "band", "rep", "size", F.coalesce("common", "size").alias("hub_part"), F.greatest(F.col("size") - F.col("own") - F.coalesce("common", "size"), F.lit(0)).alias("other_part")
    )
    words = [f"marks_{i}" for i in range(MARKS // 64)]
    bitmaps = shapes.select("rep", "unmarked", *(F.get("marks", F.lit(i)).alias(w) for i, w in enumerate(words)))
    one = checkpoint(known_parts.join(undecided(labels), ["band", "rep"]).join(bitmaps, "rep"))
    two = one.select("band", *(F.col(c).alias(f"b_{c}") for c in one.columns if c != "band"))
    most = F.least("hub_part", "b_hub_part") + F.least("other_part", "b_other_part")
    within_reach = most / (F.col("size") + F.col("b_size") - most) >= similar
    # nor more than the bits that both set, and what either has beyond one shingle per bit
    both_set = sum((F.bit_count(F.col(w).bitwiseAND(F.col(f"b_{w}"))) for w in words[1:]), F.bit_count(F.col(words[0]).bitwiseAND(F.col(f"b_{words[0]}"))))
    within_reach &= both_set + F.least("unmarked", "b_unmarked") >= similar / (1 + similar) * (F.col("size") + F.col("b_size")) - 1e-6
    pairs = one.join(two, "band").where((F.col("rep") < F.col("b_rep")) & (F.col("label") != F.col("b_label")) & within_reach)
    new = compared(pairs.select(F.col("rep").alias("a"), F.col("b_rep").alias("b"))).where(alike).select("a", "b")
    if new.limit(1).count():
        labels = components(links.unionByName(new))

    named = members.join(labels.withColumnRenamed("node", "rep"), "rep", "left")
    found = named.groupBy("doc").agg(F.min(F.coalesce("label", "rep")).alias("class_id"))
    sizes = found.groupBy("class_id").agg(F.count("*").alias("class_size"))
    classes = found.join(sizes, "class_id").withColumnRenamed("doc", key)
    return docs.select(key).join(classes, key, "left").select(
        key, F.coalesce("class_id", key).alias("class_id"), F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size")
    )
