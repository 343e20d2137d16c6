"""Encode texts by byte-pair merges with word ends, and decode them again.

A word starts as its bytes.  A segment tree over the ranks of its adjacent pairs holds in its
root the leftmost pair of the lowest rank.  That pair is merged, the leaves beside it change,
and so on until no pair is left that the vocabulary merges.  A word of n bytes thus takes
n log n steps, however long it is.  Short words do without the tree.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: New words that a worker remembers before it forgets those not met since as many words before,
#: and the longest that it remembers.
MAX_WORDS, MAX_CHARS = 200_000, 40
#: Stands for "no merge" in the tree, above every rank.
NONE = 1 << 62
#: Words of at most so many bytes are merged by looking over all their pairs, which is faster than a tree there.
SHORT = 48

#: The steps before the merges that are done here; other tokenizers are refused.
NORMALIZERS, SPLITTERS = ["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]


def merged_short(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """What ``merged`` gives, in time that grows with the square of the length."""
    pair, no = merges.get, (NONE, 0)
    found = [pair(two, no) for two in pairwise(symbols)]
    while found and (best := min(found)) is not no:
        at = found.index(best)
        symbols[at] = new = best[1]
        del symbols[at + 1], found[at]
        if at < len(found):
            found[at] = pair((new, symbols[at + 1]), no)
        if at:
            found[at - 1] = pair((symbols[at - 1], new), no)
    return symbols


def merged(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """The symbols left after all merges; ``merges`` maps a pair to its rank and its new symbol."""
    n, pair = len(symbols), merges.get
    if n < 2:
        return symbols
    size = 1 << (n - 2).bit_length()
    # a leaf is rank * n + place: of equal ranks the leftmost is the least
    tree = [NONE] * (2 * size)
    tree[size : size + n - 1] = [found[0] * n + i if (found := pair(two)) else NONE for i, two in enumerate(pairwise(symbols))]
    for at in range(size - 1, 0, -1):
        a, b = tree[2 * at], tree[2 * at + 1]
        tree[at] = a if a < b else b
    after, before = list(range(1, n + 1)), list(range(-1, n))
    while (root := tree[1]) != NONE:
        left = root % n
        right = after[left]
        following, previous = after[right], before[left]
        symbols[left] = new = pair((symbols[left], symbols[right]))[1]
        symbols[right] = -1
        after[left], before[following] = following, left
        changed = [(left, (new, symbols[following]) if following < n else None)]
        if following < n:
            changed.append((right, None))
        if previous >= 0:
            changed.append((previous, (symbols[previous], new)))
        for i, two in changed:
            found = pair(two)
            at, value = size + i, found[0] * n + i if found else NONE
            while tree[at] != value:
                tree[at] = value
                if at == 1:
                    break
                other = tree[at ^ 1]
                at >>= 1
                if other < value:
                    value = other
    return [s for s in symbols if s >= 0]


class BytePairs:
    """A tokenizer definition in JSON: byte-level merges in which a word's last symbol is marked."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, added = parts["model"], parts["added_tokens"]
        steps = [step["type"] for step in parts["normalizer"]["normalizers"]], [step["type"] for step in parts["pre_tokenizer"]["pretokenizers"]]
        plain = not any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added)
        if steps != (NORMALIZERS, SPLITTERS) or parts["decoder"] or model["type"] != "BPE" or not model["end_of_word_suffix"] or not plain:
            raise ValueError("the tokenizer has other steps than those done here")
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        # bytes are written as visible characters: themselves, or those from 256 on in turn
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        written = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.inner = [vocabulary[written[b]] for b in range(256)]
        self.last = [vocabulary[written[b] + end] for b in range(256)]
        self.special = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else re.compile("(?!)")
        self.texts = {i: t for t, i in (vocabulary | self.special).items()}
        self.pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.library = Tokenizer.from_str(definition)
        self.assigned: set[str] = set()
        self.bytes_of = {c: b for b, c in written.items()}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens, lower-cased and composed."""
        if new := set(text) - self.assigned:
            self.assigned |= {c for c in new if unicodedata.category(c) != "Cn"}
        if not new <= self.assigned:  # characters that this Python's Unicode tables don't know yet
            pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [bytes(map(self.bytes_of.__getitem__, piece)).decode() for piece, _ in pieces]
        # each character is lower-cased on its own, so a final sigma is an ordinary one
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def word(self, word: str) -> bytes:
        """The token numbers of one word, four bytes each."""
        found = self.older.get(word)
        if found is None:
            data = word.encode()
            symbols = [self.inner[b] for b in data]
            symbols[-1] = self.last[data[-1]]
            symbols = (merged_short if len(data) <= SHORT else merged)(symbols, self.merges)
            found = pack(f"<{len(symbols)}I", *symbols)
        if len(word) <= MAX_CHARS:
            if len(self.known) >= MAX_WORDS:
                self.older, self.known = self.known, {}
            self.known[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The token numbers of a text, four bytes each, the lowest byte first."""
        found = []
        for part in self.specials.split(text):
            if part in self.special:
                found.append(self.special[part].to_bytes(4, "little"))
            elif part:
                found += [self.known.get(word) or self.word(word) for word in self.words(part)]
        return b"".join(found)

    def decode(self, tokens: bytes) -> str:
        """The tokens' texts, with a blank between them."""
        return " ".join(map(self.texts.__getitem__, np.frombuffer(tokens, "<u4").tolist()))


@lru_cache(maxsize=1)
def byte_pairs(definition: str) -> BytePairs:
    """One vocabulary per Python worker, kept from task to task."""
    return BytePairs(definition)


def encode(docs: DataFrame, definition: str, *, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token numbers of every text, as the tokenizer's own library gives them.

    ``into`` is a binary column of unsigned 32-bit numbers, the lowest byte first: null for a
    null text, empty for one without words.  A column of that name is replaced; all other
    columns and all rows are kept.  Special tokens written in a text count as such.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        coder = byte_pairs(definition)
        return pa.array([None if t is None else coder.encode(t) for t in (x.as_py() for x in texts)], pa.binary())

    return docs.withColumn(into, encoded(text))


def decode(docs: DataFrame, definition: str, *, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the texts of the token numbers that ``encode`` gives (null for null).

    Such a vocabulary has no decoder: tokens keep their word ends and stand one blank apart.
    """

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        coder = byte_pairs(definition)
        return pa.array([None if row is None else coder.decode(row) for row in (x.as_py() for x in lists)], pa.string())

    return docs.withColumn(into, decoded(ids))
