"""Conversation repair, hard negatives and byte-pair encoding, against plain versions and the tokenizer's library."""

import heapq
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridsight.llm import byte_pairs, conversation_repair, hard_negatives


def plain_edits(turns):
    """Cheapest first, then alphabetical, over all edits."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, path, i, role = heapq.heappop(heap)
        if i == len(turns) and role in ("", "a"):
            return cost, path
        if (i, role) in done:
            continue
        done.add((i, role))
        due = "a" if role == "u" else "u"
        heapq.heappush(heap, (cost + 2, path + "I", i, due))
        if i < len(turns):
            turn, broken = turns[i], turns[i].isupper()
            heapq.heappush(heap, (cost + 3, path + "D", i + 1, role))
            if turn != "-":
                heapq.heappush(heap, (cost + 2 + broken, path + "R", i + 1, due))
                if turn.lower() == due or (role == "" and turn.lower() == "s"):
                    heapq.heappush(heap, (cost + broken, path + "K", i + 1, turn.lower()))


@pytest.mark.parametrize("portion", [2, 3, 32])
def test_edits_are_the_cheapest_and_first_in_the_alphabet(monkeypatch, portion):
    monkeypatch.setattr(conversation_repair, "PORTION", portion)
    rng = random.Random(1)
    for _ in range(1500):
        turns = "".join(rng.choice("suaUAo-uaua") for _ in range(rng.randrange(12)))
        assert conversation_repair.cheapest_edits(turns) == plain_edits(turns), turns


def test_a_very_long_conversation_is_repaired():
    rng = random.Random(2)
    turns = "".join(rng.choice("uauauaU-") for _ in range(20_000))
    cost, edits = conversation_repair.cheapest_edits(turns)
    assert cost == 3 * edits.count("D") + 2 * (edits.count("I") + edits.count("R")) + sum(
        t == "U" and e != "D" for t, e in zip(turns, edits.replace("I", ""))
    )


def test_repaired_conversations(spark):
    # made up for the test: a blank turn, a repeat, a wrong role, a lost answer, nulls and an unknown role
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", " \t"), (1, 4, "user", "Well"),
        (2, 0, "user", "Why?"), (2, 1, "assistant", "So."), (2, 1, "assistant", "So."), (2, None, None, None),
        (3, 5, "narrator", "Once."), (3, 6, "assistant", "Yes. "),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, old string")
    found = {r.conv_id: r for r in conversation_repair.repair(table).collect()}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost)
    assert counts(found[1]) == (1, 1, 0, 1, 0, 6) and found[1].audit == "KKDR"
    assert counts(found[2]) == (0, 1, 1, 0, 2, 6) and found[2].audit == "DKKD"
    assert counts(found[3]) == (0, 0, 0, 0, 1, 2) and found[3].audit == "RK"
    assert [tuple(t) for t in found[3].turns] == [("user", "Once."), ("assistant", "Yes. ")]
    assert [t.role for t in found[1].turns] == ["system", "user", "assistant"]
    assert conversation_repair.repair(table.limit(0)).count() == 0


def plain_negatives(rows, anchors):
    found = set()
    for a, label, x in rows:
        if a in anchors:
            scored = sorted((-int(np.dot(x, y)), k, other) for k, other, y in rows if k != a and len(y) == len(x))
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                near = [(k, -s) for s, k, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
                found |= {(a, positive, rank, k, -p, s) for rank, (k, s) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("blocks", [(16384, 2048), (40, 7)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "VECTORS_PER_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", blocks[1])
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 60, (4, 8))
    rows = [(i, int(c := rng.integers(4)), [int(v) for v in centres[c] + centres[0] + rng.normal(0, 40, 8)]) for i in range(300)]
    rows += [(300 + i, i % 4, rows[0][2]) for i in range(30)]  # ties
    rows += [(400, 1, [0] * 8), (401, 2, [0] * 8), (402, 1, [0] * 8), (403, 1, [5, 5]), (404, 1, [6, 6]), (405, 2, [3, 3])]
    table = spark.createDataFrame(rows + [(500, None, [1] * 8), (501, 1, None)], "key long, label int, vector array<long>")
    anchors = [0, 7, 50, 99, 301, 400, 403, 500]
    got = hard_negatives.hard_negatives(table, table.where(F.col("key").isin(anchors)))
    assert {tuple(r) for r in got.collect()} == plain_negatives(rows, anchors)
    assert hard_negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


def test_tokens_equal_those_of_the_library(spark, definition):
    rng = random.Random(6)
    characters = [chr(c) for c in range(32, 0x3100) if c < 0xD800] + ["İ", "Σ", "中", "\U0001f600", "Ᲊ", "<|endoftext|>"] + [" "] * 3000 + list("etaoin's") * 600
    texts = ["", " ", None, "中文" * 4000, "I'LL say ΑΣ. <|endoftext|><|startoftext|>x", "x" * 3000]
    texts += ["".join(rng.choices(characters, k=rng.randrange(200))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("decoded", F.lit("old"))
    found = byte_pairs.decode(byte_pairs.encode(docs, definition), definition).orderBy("doc_id").collect()
    library = Tokenizer.from_str(definition)
    for row, text in zip(found, texts, strict=True):
        if text is None:
            assert row.token_ids is None and row.decoded is None
        else:
            ids = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
            assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_merges_follow_the_lowest_rank_from_the_left():
    merges = {(1, 1): (0, 2), (2, 1): (1, 3), (2, 2): (2, 4)}
    assert byte_pairs.merged([1] * 5, merges) == [2, 3]
    assert byte_pairs.merged([1], merges) == [1] and byte_pairs.merged([], merges) == []


def test_short_words_merge_as_long_ones_do():
    numbers = np.random.default_rng(2)
    pairs = [(a, b) for a in range(12) for b in range(12)]
    merges = {pairs[at]: (rank, 2 + rank % 10) for rank, at in enumerate(numbers.permutation(len(pairs))[:90])}
    for length in range(60):
        word = numbers.integers(0, 12, length).tolist()
        assert byte_pairs.merged_short(list(word), merges) == byte_pairs.merged(list(word), merges)
