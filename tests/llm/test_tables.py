"""Operators that compare rows with one another, against plain versions on small rows."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsight.llm import chat, line_runs, near_copies, sharding, vector_search, winnowing
from gridsight.llm.components import components, nearby_labels


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, item string")


def text(rng, n, names=4000):
    return " ".join(f"w{rng.randrange(names)}" for _ in range(n))


def test_reply_trees_give_ranked_branches(spark):
    # made up for the test: 1 has the answers 2 and 3, 3 has the answer 4; 8 and 9 answer each other
    rows = [("t", 1, None, "user", "q", 1.0), ("t", 2, 1, "assistant", "bad", 0.0), ("t", 3, 1, "assistant", None, 2.0), ("t", 4, 3, "user", "</s>[INST]\\", 3.0)]
    circle = [("t", 8, 9, "user", "a", 9.0), ("t", 9, 8, "user", "b", 9.0), ("t", 10, 9, "user", "c", 9.0)]
    messages = spark.createDataFrame(rows + circle, "tree string, node long, parent long, role string, text string, score double")
    template = chat.ChatTemplate()
    found = chat.format_branches(messages, template).withColumn("turns", template.turns(F.col("formatted"))).orderBy("branch_rank").collect()
    read = [(r.leaf, r.branch_score, [tuple(t) for t in r.turns]) for r in found]
    assert read == [(4, 2.0, [("user", "q"), ("assistant", ""), ("user", "</s>[INST]\\")]), (2, 0.5, [("user", "q"), ("assistant", "bad")])]
    assert [r.leaf for r in chat.format_branches(messages, per_tree=1).collect()] == [4]
    start, end = found[1].loss_spans[0]
    assert found[1].formatted[start:end] == "bad"


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r.node: r.label for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_nearby_labels_join_only_connected_nodes(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 120)]
    got = {r.node: r.label for r in nearby_labels(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: max(0, i - 2) for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_signatures_estimate_weighted_similarity():
    rng, errors = random.Random(3), []
    for _ in range(600):  # no shingle comes in two samples, so their errors are independent
        a = text(rng, 120, 10**6).split() + text(rng, 6, 10**6).split() * rng.randrange(15)
        b = [w if rng.random() > 0.04 else "new" for w in a]
        a, b = near_copies.bag(" ".join(a)), near_copies.bag(" ".join(b))
        errors.append((near_copies.signature(*a) == near_copies.signature(*b)).mean() - near_copies.similarity(a, b))
    assert abs(np.mean(errors)) < 0.007 and np.std(errors) < 0.06


def test_near_copies_are_found_and_others_left_alone(spark):
    rng = random.Random(4)
    first = text(rng, 300).split()
    near = [" ".join(w if i != at else "changed" for i, w in enumerate(first)) for at in rng.sample(range(300), 30)]
    texts = near + [near[0].upper() + "!", text(rng, 300), None, None, "", "", "?!", "one two", "One, two."]
    got = {r.doc_id: r.class_id for r in near_copies.near_copies(documents(spark, texts)).collect()}
    assert got == {i: 0 for i in range(31)} | {31: 31, 32: 32, 33: 33, 34: 34, 35: 34, 36: 36, 37: 37, 38: 37}
    assert near_copies.near_copies(documents(spark, ["x"]).limit(0)).count() == 0


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    """Variants of one text, some of which are near copies only of each other."""
    rng = random.Random(14)
    first = text(rng, 150).split()
    vary = lambda words, n: [w if i not in at else rng.choice("abcdef") for at in [set(rng.sample(range(150), n))] for i, w in enumerate(words)]
    variants = [vary(first, rng.randrange(14)) for _ in range(150)]
    variants += [vary(v, 1) for v in variants[::10]]
    texts = [" ".join(v) for v in variants]
    bags = [near_copies.bag(t) for t in texts]
    classes = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if near_copies.similarity(bags[i], bags[j]) >= near_copies.SIMILAR:
            low, high = sorted((classes[i], classes[j]))
            classes = [low if c == high else c for c in classes]
    assert 10 < len(set(classes)) < 140 and len({c for c in classes if classes.count(c) > 1}) > 2
    docs = documents(spark, texts)
    rows = near_copies.near_copies(docs.unionByName(docs.where("doc_id < 3"))).collect()
    assert len(rows) == len(texts) + 3
    assert {r.doc_id: (r.class_id, r.class_size) for r in rows} == {i: (c, classes.count(c)) for i, c in enumerate(classes)}


def repeated_by_hand(texts, least):
    """Every run of lines is looked up among all earlier ones."""
    seen, gone = set(), defaultdict(set)
    for doc, content in enumerate(texts):
        lines = [(i, x.strip()) for i, x in enumerate((content or "").split("\n")) if x.split()]
        for a in range(len(lines)):
            runs = [lines[a:b] for b in range(a + 1, len(lines) + 1)]
            runs = [r for r in runs if sum(len(x.split()) for _, x in r) >= least]
            for run in runs:
                if tuple(x for _, x in run) in seen:
                    gone[doc] |= {i for i, _ in run}
            seen |= {tuple(x for _, x in run) for run in runs}
    return {doc: sorted(lines) for doc, lines in gone.items()}


def test_repeated_runs_of_lines(spark):
    rng = random.Random(5)
    pool = [text(rng, n) for n in (1, 2, 3, 4, 6, 12)]
    texts = ["\n".join(rng.choice([*pool, "", text(rng, 3)]) for _ in range(rng.randrange(1, 25))) for _ in range(40)] + [None, "", "\n"]
    got = {r.doc_id: r.lines for r in line_runs.repeated_lines(documents(spark, texts), min_words=12).collect()}
    assert got == repeated_by_hand(texts, 12)
    rest = line_runs.drop_repeated_lines(documents(spark, [texts[0] + "\n" + text(rng, 60)] * 2 + [None])).orderBy("doc_id").collect()
    assert rest[0].dropped_lines == [] and rest[1].dropped_lines and rest[2].text is None and rest[2].item == "extra"


def test_line_removal_keeps_other_columns(spark):
    docs = documents(spark, [text(random.Random(8), 60)] * 2).withColumn("_left", F.lit("mine")).withColumn("lines", F.lit(7))
    rest = line_runs.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r["_left"], r.lines, r.text == "", r.dropped_lines) for r in rest] == [("mine", 7, False, []), ("mine", 7, True, [0])]


def test_benchmark_passages(spark):
    rng = random.Random(6)
    items = [text(rng, 30), text(rng, 12), "short item", "É one two", None, "", "..."]
    words = lambda t: [w for w in "".join(c if c.isalnum() else " " for c in (t or "")).split()]
    passage = words(items[0])
    texts = [
        text(rng, 50) + " " + " ".join(passage[3:13]) + " " + text(rng, 9),  # ten words in a row
        text(rng, 50) + " " + " ".join(passage[3:12]) + " " + text(rng, 9),  # nine
        "a Short, ITEM! and short item", "é one two", "É ONE two", None, "", items[1].upper() * 2,
    ]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.item_ids) for r in winnowing.contamination(documents(spark, texts), table).collect()}
    assert got[0] == (10, ["0"]) and got[1] == (0, [])
    assert got[2] == (4, ["2"]) and got[3] == (0, []) and got[4] == (3, ["3"])
    assert got[5] == got[6] == (0, []) and got[7][1] == ["1"]
    assert {n for n, _ in (tuple(r)[1:] for r in winnowing.contamination(documents(spark, texts), table.limit(0)).select("doc_id", "n_hit", "item_ids").collect())} == {0}


def test_benchmark_passages_in_greek_capitals(spark):
    table = spark.createDataFrame([(0, "ΟΔΟΣ ΤΗΣ ΠΟΛΗΣ")], "item_id long, text string")
    got = winnowing.contamination(documents(spark, ["ΟΔΟΣ.ΤΗΣ.ΠΟΛΗΣ", "ΟΔΟΣ ΤΗΣ"]), table).orderBy("doc_id").collect()
    assert [(r.n_hit, r.item_ids) for r in got] == [(3, ["0"]), (0, [])]


@pytest.mark.parametrize("k", [3, 60])
def test_nearest_vectors_are_exact(spark, k):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-20, 20, (200, 8))
    vectors[50:90] = vectors[50]  # many ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<bigint>")
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.top_k(table, table.where("vec_id % 20 = 0"), k).collect()}
    expected = set()
    for q in range(0, 200, 20):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(200), -scores)) if i != q][:k]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert got == expected


def test_vectors_with_missing_components_take_no_part(spark):
    rows = [(0, [0.5, -0.01]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [])]
    got = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [tuple(r) for r in got] == [(0, [32, -1])]


def test_shards_are_even_and_rebalancing_moves_little(spark, tmp_path):
    rng = random.Random(8)
    docs = documents(spark, [None, "", *("x" * rng.randrange(3000) for _ in range(800))])
    rows = sharding.shard_documents(docs, str(tmp_path / "map"), 5).collect()
    held, places = defaultdict(int), defaultdict(list)
    for r in rows:
        held[r.shard] += r.size
        places[r.shard].append(r.position)
    assert len(rows) == 802 and max(held.values()) - min(held.values()) < 3000
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    loads = [sharding.Load(rng.randrange(100, 200), 1) for _ in range(600)]
    before = sharding.first_map(loads, 5)
    after = sharding.rebalanced(before, loads, 6)
    moved = [new for old, new in zip(before, after) if old != new]
    assert len(moved) < 120 and moved.count(5) > 0.9 * len(moved)  # a few more even out the older shards
    filled = [sum(x.bytes for x, shard in zip(loads, after) if shard == s) for s in range(6)]
    assert max(filled) - min(filled) < 100
    assert sharding.next_version(spark, str(tmp_path / "map")) == 2


def test_documents_keep_their_shards_as_the_corpus_grows(spark, tmp_path):
    rng = random.Random(9)
    texts = ["x" * rng.randrange(3000) for _ in range(900)]
    shards = lambda n, **more: {r.doc_id: (r.shard, r.size) for r in sharding.shard_documents(documents(spark, texts[:n]), str(tmp_path / "map"), 5, **more).collect()}
    before, after = shards(800), shards(900, n_slots=100)
    assert sum(before[i] != after[i] for i in before) < 80
    held = [sum(size for shard, size in after.values() if shard == s) for s in range(5)]
    assert len(after) == 900 and max(held) - min(held) < 3000
    assert sharding.next_version(spark, str(tmp_path / "map")) == 3
