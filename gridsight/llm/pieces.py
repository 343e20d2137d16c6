"""Encode texts to subword pieces by the most likely segmentation, and decode them again.

A double-array trie holds the pieces.  A Viterbi pass over a word's characters picks the
segmentation with the highest sum of log scores.  Characters without a piece become one
piece per UTF-8 byte.  Decoding gives back every text exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose pieces a worker remembers before it starts anew; one takes about 250 bytes.
MAX_WORDS = 200_000
#: New words that one Viterbi pass takes together, which bounds its arrays.
WORDS_PER_PASS = 10_000
#: What the pieces write for a blank.
BLANK = "▁"

_LETTER, _OTHER = r"[^\W\d_¹²³¼½¾]", r"(?:[^\w \n]|[\d_¹²³¼½¾])"
#: Blanks, others, letters; blanks and others; blanks; a line break.
_CUT_WORDS = rf" *{_OTHER}*{_LETTER}+| *{_OTHER}+| +|\n"


class Trie:
    """A double-array trie over UTF-8 bytes: the child of s by byte b is base[s] + b if check says s."""

    def __init__(self, entries: dict[bytes, int]):
        children: dict[bytes, set[int]] = {b"": set()}
        for entry in entries:
            for i, byte in enumerate(entry):
                children.setdefault(entry[:i], set()).add(byte)
        self.base, self.check, self.value = [0] * 512, [-1] * 512, [-1] * 512
        self.check[0] = 0
        places = {b"": 0}
        # nodes with one child fill the gaps; the others are tried from a mark that moves on where it is crowded
        gap, mark = 256, 256
        for prefix in sorted(filter(children.get, children), key=len):
            state, following = places[prefix], sorted(children[prefix])
            while self.check[gap] >= 0:
                gap += 1
            first = base = (gap if len(following) == 1 else max(gap, mark)) - following[0]
            while any(self.check[base + b] >= 0 for b in following):
                base += 1
                self._grow(base)
            if len(following) > 1 and base - first > 64:
                mark = base + following[0]
            self.base[state] = base
            for b in following:
                child = prefix + bytes([b])
                places[child] = base + b
                self.check[base + b] = state
                self.value[base + b] = entries.get(child, -1)
            self._grow(max(base, gap))
        self.base, self.check, self.value = map(np.array, (self.base, self.check, self.value))

    def _grow(self, used: int) -> None:
        """Keep room for two more nodes' children."""
        if used + 512 > len(self.check):
            more = len(self.check)
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more


class Pieces:
    """The pieces of a SentencePiece model file with byte fallback."""

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(lib.get_piece_size())
        byte_ids = {int(lib.id_to_piece(i)[3:5], 16): i for i in ids if lib.is_byte(i)}
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte pieces")
        self.byte_ids = np.array([byte_ids[b] for b in range(256)])
        texts = {i: lib.id_to_piece(i).replace(BLANK, " ") for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))}
        given = {i: lib.get_score(i) for i in texts}
        if all(s == int(s) for s in given.values()):
            # a merge order (0, -1, -2, ...), not log scores: take frequencies as falling with the rank
            given = {i: -math.log(2 - s) for i, s in given.items()}
            total = math.log(sum(map(math.exp, given.values())))
            given = {i: s - total for i, s in given.items()}
        self.scores = np.array([given.get(i, 0.0) for i in ids])
        self.unknown = min(given.values()) - 10
        self.trie = Trie({t.encode(): i for i, t in texts.items()})
        self.written = [texts.get(i, "").encode() for i in ids]
        for byte, i in byte_ids.items():
            self.written[i] = bytes([byte])
        # where no piece goes on, a text can be cut: after letters, before blanks and at line breaks
        cuts = not any(re.search(rf"[^ ] |\n|{_LETTER}(?!{_LETTER}|$)", t) for t in texts.values())
        self.words = re.compile(_CUT_WORDS if cuts else r"(?s).+")
        self.known: dict[str, bytes] = {}

    def segment(self, words: list[str]) -> list[bytes]:
        """Each word's segmentation with the highest sum of scores, four bytes per piece; ties go to the longer last piece.

        The Viterbi pass takes all words together, one character position after another.
        """
        if not words:
            return []
        trie, data = self.trie, [w.encode() for w in words]
        ends = np.cumsum([len(d) for d in data])
        begins = ends - [len(d) for d in data]
        text = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
        word = np.repeat(np.arange(len(words)), ends - begins)
        chars = np.flatnonzero((text & 0xC0) != 0x80)
        edges = [(chars, np.append(chars[1:], len(text)), np.full(len(chars), -1))]  # one character as bytes
        at, state, reach = chars, np.zeros(len(chars), np.int64), chars
        while len(at):
            child = trie.base[state] + text[reach]
            going = (trie.check[child] == state) & (trie.base[state] > 0)
            at, state, reach = at[going], child[going], reach[going] + 1
            piece = trie.value[state]
            whole = piece >= 0
            edges.append((at[whole], reach[whole], piece[whole]))
            inside = reach < ends[word[at]]
            at, state, reach = at[inside], state[inside], reach[inside]
        start, end, piece = (np.concatenate(x) for x in zip(*edges))
        gain = np.where(piece >= 0, self.scores[piece], self.unknown)
        depth = end - begins[word[start]]
        order = np.lexsort((start, end, depth))
        start, end, piece, gain, depth = (x[order] for x in (start, end, piece, gain, depth))

        # best[i + 1 + word number] is the best sum of a word's first characters up to byte i
        best = np.zeros(len(text) + len(words) + 1)
        chosen = np.zeros(len(text) + 1, np.int64)
        shift = word[start]
        for low, high in zip(bounds := np.flatnonzero(np.diff(depth, prepend=-1)), np.append(bounds[1:], len(depth))):
            sums = best[start[low:high] + shift[low:high]] + gain[low:high]
            first = np.flatnonzero(np.diff(end[low:high], prepend=-1))
            top = np.maximum.reduceat(sums, first)
            best[end[low:high][first] + shift[low:high][first]] = top
            winners = np.flatnonzero(sums == np.repeat(top, np.diff(np.append(first, high - low))))[::-1]
            chosen[end[low:high][winners]] = low + winners  # the last assignment, the earliest start, stays

        # walk back from every word's end and write each piece at its first byte
        numbers = np.full(len(text), -1)
        words_left, place = np.flatnonzero(ends > begins), ends[ends > begins]
        while len(words_left):
            edge = chosen[place]
            place, last, number = start[edge], end[edge], piece[edge]
            numbers[place] = number
            for i in range(4):  # the bytes of a character without a piece
                byte = place[(number < 0) & (place + i < last)] + i
                numbers[byte] = self.byte_ids[text[byte]]
            more = place > begins[words_left]
            words_left, place = words_left[more], place[more]
        written = numbers >= 0
        upto = 4 * np.concatenate([[0], np.cumsum(written)])
        flat = numbers[written].astype(np.int32).tobytes()
        return [flat[i:j] for i, j in zip(upto[begins].tolist(), upto[ends].tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The pieces of each text, written with a blank before it, four bytes per piece."""
        split = [self.words.findall(" " + t) if t else [] for t in texts]
        used = set().union(*split)
        new = list(used - self.known.keys())
        if len(self.known) + len(new) > MAX_WORDS:
            self.known.clear()
            new = list(used)
        for i in range(0, len(new), WORDS_PER_PASS):
            some = new[i : i + WORDS_PER_PASS]
            self.known.update(zip(some, self.segment(some)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def pieces(model: bytes) -> Pieces:
    """One vocabulary per Python worker, kept from task to task."""
    return Pieces(model)


def _portions(texts: pa.Array, chars: int = 500_000) -> Iterator[list[str]]:
    """The texts in runs of about so many characters, so that little is split at a time."""
    some, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        some.append(text)
        size += len(text)
        if size >= chars:
            yield some
            some, size = [], 0
    yield some


def encode(docs: DataFrame, model: bytes, *, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece numbers of every text (null for a null text, none for an empty one).

    A column named ``into`` is replaced; all other columns and all rows are kept.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        p = pieces(model)
        ends, ids = [0], bytearray()
        for some in _portions(texts):
            for row in p.encode(some):
                ids += row
                ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    return docs.withColumn(into, F.when(F.col(text).isNotNull(), encoded(text)))


def decode(docs: DataFrame, model: bytes, *, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the texts that lists of piece numbers stand for (null for null)."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        p = pieces(model)
        # the lists' numbers stay in one flat array
        numbers, ends, known = lists.values.to_numpy(), lists.offsets.to_numpy(), lists.is_valid().to_pylist()
        return pa.array([p.decode(numbers[i:j]) if there else None for i, j, there in zip(ends, ends[1:], known)], pa.string())

    return docs.withColumn(into, decoded(ids))
