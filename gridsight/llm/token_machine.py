"""A byte-level BPE tokenizer compiled to a deterministic transducer that counts tokens.

Splitting a text into words and merging each word's bytes are both finite-state jobs.
The machine built here does them together: it reads characters, and every transition is
annotated with the number of tokens it adds.  States are made when a text first reaches
them, so only the part of the machine that the texts use is ever built.

Merging rests on one property of BPE: a token sequence is the encoding of its bytes
exactly if every two neighbours are the encoding of their own bytes.  The last token of
every prefix then follows from the last tokens of a few shorter prefixes, namely those
after which a vocabulary entry may still be under way.  They form the state.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

from tokenizers import Tokenizer

#: What the word pattern treats as contractions: an apostrophe at a word's start and these.
_SHORT_ENDINGS = frozenset("stmd")
_LONG_ENDINGS = {"r": "e", "v": "e", "l": "l"}

#: Words whose composed transitions are kept, and states kept, before they are made anew.
#: A word takes about 200 bytes and a state about 1 KB.
MAX_WORDS, MAX_STATES = 200_000, 250_000


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, reversed."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """Vocabulary, merge order and the neighbour test of a byte-level BPE tokenizer."""

    def __init__(self, model: dict):
        symbols = _byte_symbols()
        as_bytes = lambda s: bytes(symbols[c] for c in s)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.order = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.vocabulary = {bytes([b]) for b in range(256)} | {a + b for a, b in self.order}
        self.beginnings = {t[:i] for t in self.vocabulary for i in range(len(t))}
        self.shared = {t: t for t in self.vocabulary | self.beginnings}  # one object for equal bytes
        self.neighbours = lru_cache(maxsize=200_000)(self._neighbours)

    def encode(self, data: bytes) -> list[bytes]:
        """Merge by order until no merge applies."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.order.get((parts[i], parts[i + 1]), 1 << 60))
            if (parts[best], parts[best + 1]) not in self.order:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _neighbours(self, left: bytes, right: bytes) -> bool:
        return self.encode(left + right) == [left, right]


#: A word under way: for every prefix after which a vocabulary entry may still be under
#: way, the bytes since, the prefix's last token, and its token count less the present one.
Word = tuple[tuple[bytes, bytes, int], ...]
EMPTY: Word = ((b"", b"", 0),)


class State(dict):
    """Character -> (next state, tokens added); filled in as characters are met."""

    __slots__ = ("machine", "mode", "word", "held")

    def __init__(self, machine: Machine, mode: str, word: Word, held: str):
        self.machine, self.mode, self.word, self.held = machine, mode, word, held

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = step = self.machine.step(self, char)
        return step


class Composed(dict):
    """String -> the transitions of its characters from one state, composed into one."""

    __slots__ = ("start",)

    def __init__(self, start: State):
        self.start = start

    def __missing__(self, text: str) -> tuple[State, int]:
        at, count = self.start, 0
        for char in text:
            at, added = at[char]
            count += added
        if len(self) >= MAX_WORDS:
            self.clear()
        self[text] = at, count
        return at, count


class Machine:
    """The transducer of one tokenizer file (a JSON text with byte-level BPE)."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        split = parsed["pre_tokenizer"] or {}
        if parsed["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex", True):
            raise ValueError("only byte-level BPE tokenizers with the usual word pattern can be compiled")
        if parsed["normalizer"] or split.get("add_prefix_space") or parsed["model"].get("ignore_merges"):
            raise ValueError("tokenizers that change the text before splitting can't be compiled")
        self.merges = Merges(parsed["model"])
        self.split = Tokenizer.from_str(definition).pre_tokenizer
        self.added = added_tokens(definition)
        self.classes: dict[str, str] = {}
        self.clear()

    def clear(self) -> None:
        self.states: dict[tuple, State] = {}
        self.words: dict[tuple[Word, int], tuple[Word, int]] = {}
        self.start = self.state("start", EMPTY)
        self.after_space = Composed(self.state("space", EMPTY, " "))

    def state(self, mode: str, word: Word = EMPTY, held: str = "") -> State:
        key = (mode, word, held)
        found = self.states.get(key)
        if found is None:
            found = self.states[key] = State(self, mode, word, held)
        return found

    def kind(self, char: str) -> str:
        """letter, number, space or other, as the tokenizer's own word pattern has it."""
        found = self.classes.get(char)
        if found is None:
            joins = lambda before: len(self.split.pre_tokenize_str(before + char)) == 1
            found = "letter" if joins("a") else "number" if joins("1") else "other" if joins("!") else "space"
            self.classes[char] = found
        return found

    def add(self, word: Word, text: str) -> tuple[Word, int]:
        """The word after more characters, and the tokens that they add (may be negative)."""
        added = 0
        for byte in text.encode():
            step = self.words.get((word, byte))
            if step is None:
                step = self.words[(word, byte)] = self._add_byte(word, byte)
            word, more = step
            added += more
        return word, added

    def _add_byte(self, word: Word, byte: int) -> tuple[Word, int]:
        grown = [(since + bytes([byte]), last, count) for since, last, count in word]
        merges = self.merges
        token, added = next(
            (since, count + 1)
            for since, last, count in grown  # longest first
            if since in merges.vocabulary and (not last or merges.neighbours(last, since))
        )
        shared = merges.shared
        kept = [(shared[since], last, count - added) for since, last, count in grown if since in merges.beginnings]
        return (*kept, (b"", shared[token], 0)), added

    def open(self, char: str, before: int = 0) -> tuple[State, int]:
        """Begin a word with a character; ``before``: tokens that the last word still adds."""
        kind = self.kind(char)
        if kind == "space":
            return self.state("space", EMPTY, char), before
        word, added = self.add(EMPTY, char)
        return self.state("apostrophe" if char == "'" else kind, word), before + added

    def step(self, at: State, char: str) -> tuple[State, int]:
        mode, word, held = at.mode, at.word, at.held
        kind = self.kind(char)
        if mode == "start":
            return self.open(char)
        if mode == "space":  # the last white-space character is held: it may belong to the next word
            if kind == "space":
                word, added = self.add(word, held)
                return self.state("space", word, char), added
            if held == " ":
                word, added = self.add(EMPTY, held + char)
                return self.state(kind, word), added
            return self.open(char, self.add(EMPTY, held)[1])
        if mode == "apostrophe":
            if held:
                if char == _LONG_ENDINGS[held]:
                    return self.start, self.add(word, held + char)[1]
                letters, added = self.open(held)
                after, more = letters[char]
                return after, added + more
            if char in _SHORT_ENDINGS:
                return self.start, self.add(word, char)[1]
            if char in _LONG_ENDINGS:
                return self.state("apostrophe", word, char), 0
            mode = "other"
        if kind == mode:
            word, added = self.add(word, char)
            return self.state(mode, word), added
        return self.open(char)

    def end(self, at: State) -> int:
        """Tokens that the characters still held add when the text ends."""
        if not at.held:
            return 0
        return self.add(at.word if at.mode == "space" else EMPTY, at.held)[1]

    def run(self, text: str, at: State | None = None) -> tuple[State, int]:
        """Follow the transitions and add up their token counts, a word at a time."""
        first, *words = text.split(" ")
        at, count = self.start if at is None else at, 0
        for char in first:
            at, added = at[char]
            count += added
        single, after_space = self.after_space.start, self.after_space
        for word in words:
            at, added = at[" "]
            count += added
            if at is single:
                at, added = after_space[word]
                count += added
            else:
                for char in word:
                    at, added = at[char]
                    count += added
        return at, count

    def count(self, text: str) -> int:
        """Tokens of a whole text; added tokens of the tokenizer count as one each."""
        if len(self.states) > MAX_STATES:
            self.clear()
        pieces = self.added.split(text) if self.added else [text]
        total = len(pieces) - 1
        for piece in pieces:
            at, count = self.run(piece)
            total += count + self.end(at)
        return total


def added_tokens(definition: str) -> re.Pattern | None:
    """A pattern for the strings that the tokenizer takes as one token wherever they stand."""
    added = json.loads(definition)["added_tokens"]
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
        raise ValueError("added tokens that depend on their surroundings can't be compiled")
    names = sorted((t["content"] for t in added), key=len, reverse=True)
    return re.compile("|".join(map(re.escape, names))) if names else None
