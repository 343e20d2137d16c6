"""Find secrets in texts, also where they are encoded, and say where in the text they are.

A text is a first layer.  Stretches of a layer that hold URL escapes, Unicode escapes,
base64 or compressed data are decoded, and each decoded stretch becomes a layer of its own.
A worklist takes the layers one by one until no new one appears.  Every layer is searched
by the same patterns, and what is found is mapped back to the characters of the first one.
"""

from __future__ import annotations

import base64
import bz2
import itertools
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_FORM = re.compile(r"(?<![\w.~*%+-])(?=[\w.~*+-]*+%[0-9A-Fa-f]{2})[\w.~*%+-]{12,}", re.ASCII)
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BREAK = re.compile(r"[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t]*+")  # or its escape, as in JSON
#: Base64 on one or more lines; the first may be short, as other text can stand before it.
_BASE64 = re.compile(
    rf"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{{16,}}+|[A-Za-z0-9+/_-]++(?={_BREAK.pattern}[A-Za-z0-9+/_-]{{16}}))"
    rf"(?:{_BREAK.pattern}[A-Za-z0-9+/_-]++)*={{0,2}}"
)

#: Single-byte characters of UTF-16 text, in either byte order.
_WIDE = re.compile(r"(?:[\t\n\r -~]\x00){8,}")
_PACKED = re.compile(r"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")

#: A layer that decompresses to more characters than this is not unpacked: such a stretch
#: is reported as a finding of the kind ``packed`` so that nobody takes it for searched.
#: The same holds for data that are compressed more often than ``MAX_NESTED`` times.
MAX_UNPACKED = 64 << 20
MAX_NESTED = 16
#: Bytes unpacked at a time: of damaged data, what lies so far before the damage is lost at most.
_CHUNK = 256

Span = tuple[int, int]


def find(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand in a text as they are."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


class Layer:
    """A decoded text and, for each of its characters, the stretch of the first layer it stems from.

    Decoded bytes stand in it as the characters of the same numbers (Latin-1).  All patterns
    are ASCII, so they match in UTF-8 text as well, and no byte is lost for the next decoder.
    """

    def __init__(self, text: str, origins: list[tuple[int, Span, bool]] | None, nested: int = 0):
        self.text = text
        self.origins = origins  # (first character, stretch, not encoded) of each piece; None: the first layer
        self.nested = nested  # how often the text was compressed

    def _pieces(self, start: int, end: int):
        """(stretch, not encoded) of the part of every piece that lies between two characters."""
        for i in range(max(0, bisect_right(self.origins, start, key=lambda o: o[0]) - 1), len(self.origins)):
            first, (a, b), plain = self.origins[i]
            if first >= end:
                break
            last = self.origins[i + 1][0] if i + 1 < len(self.origins) else len(self.text)
            if last > start:
                yield ((a + max(0, start - first), a + min(last, end) - first) if plain else (a, b)), plain

    def source(self, start: int, end: int) -> Span:
        if self.origins is None:
            return start, end
        spans = [span for span, _ in self._pieces(start, end)]
        return min(a for a, _ in spans), max(b for _, b in spans)

    def is_plain(self, start: int, end: int) -> bool:
        """Whether these characters stand in the first layer as they are, side by side."""
        if self.origins is None:
            return True
        a, b = self.source(start, end)
        return b - a == end - start and all(plain for _, plain in self._pieces(start, end))


class TooLarge(Exception):
    pass


def _reader(start: str):
    """A decompressor for data that start like this; None if they aren't compressed."""
    if not _PACKED.match(start):
        return None
    if start[0] == "B":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor(memlimit=256 << 20) if start[0] == "\xfd" else zlib.decompressobj(wbits=47)


def _unpack(text: str, start: int) -> tuple[str, int]:
    """The content of the gzip, zlib, bzip2 or xz data at ``start``, joined members included, and their end.

    Of data that are cut off or damaged, the content up to there is given.
    """
    out, size, at = [], 0, start
    while reader := _reader(text[at : at + 6]):
        while not reader.eof and at < len(text):
            data = text[at : at + _CHUNK].encode("latin-1", "replace")
            try:
                out.append(reader.decompress(data, MAX_UNPACKED + 1 - size))
            except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
                return b"".join(out).decode("latin-1"), at
            size += len(out[-1])
            if size > MAX_UNPACKED:
                raise TooLarge
            at += len(data) - len(reader.unused_data)
        if not reader.eof:
            break
    return b"".join(out).decode("latin-1"), at


def _unpacked(layer: Layer, found: set) -> list[Layer]:
    """A layer for each stretch of compressed data; those that are too large are added to ``found``."""
    new, at = [], 0
    while m := _PACKED.search(layer.text, at):
        at = m.end()
        try:
            content, end = _unpack(layer.text, m.start())
            if content and layer.nested == MAX_NESTED:
                raise TooLarge
        except TooLarge:
            found.add(("packed", *layer.source(m.start(), len(layer.text))))
            continue
        if content:
            new.append(Layer(content, [(0, layer.source(m.start(), end), False)], layer.nested + 1))
            at = max(at, end)
    return new


def _decode_base64(layer: Layer, lines: list[Span], starts: int = 4) -> list[Layer]:
    """What the joined lines hold if they are base64.

    A path, a name or a word on a line of its own can stand before the encoded data and
    look like a part of them, so decoding starts at each of the first four characters.
    """
    run = "".join(layer.text[a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
    spans = [layer.source(*line) for line in lines]
    firsts = list(itertools.accumulate((b - a for a, b in lines[:-1]), initial=0))
    new = []
    for skipped in range(starts):
        body = run[skipped : len(run) - ((len(run) - skipped) % 4 == 1)]
        text = base64.b64decode(body + "=" * (-len(body) % 4)).decode("latin-1")
        origins = [(max(0, first - skipped) * 3 // 4, span, False) for first, span in zip(firsts, spans)]
        new.append(Layer(text, origins, layer.nested))
    return new


def _base64_layers(layer: Layer) -> list[Layer]:
    new = []
    for m in _BASE64.finditer(layer.text):
        edges = [m.start(), *itertools.chain(*(b.span() for b in _BREAK.finditer(layer.text, *m.span()))), m.end()]
        lines = list(zip(edges[::2], edges[1::2]))
        new += _decode_base64(layer, lines)
        if len(lines) > 1:  # each line may also be encoded by itself
            for line in lines:
                if line[1] - line[0] >= 16:
                    new += _decode_base64(layer, [line], starts=1)
    return new


def _unquote(run: str) -> str:
    return unquote_to_bytes(run).decode("latin-1")


def _unescape(run: str) -> str:
    units = b"".join(int(run[i + 2 : i + 6], 16).to_bytes(2, "little") for i in range(0, len(run), 6))
    return units.decode("utf-16-le", "replace")


def _rewritten(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The whole layer with every match decoded in place, so that secrets may cross its edges."""
    pieces, origins, at, length = [], [], 0, 0

    def add(piece: str, start: int, end: int, decoded: bool) -> None:
        nonlocal length
        if piece:
            pieces.append(piece)
            origins.append((length, layer.source(start, end), not decoded and layer.is_plain(start, end)))
            length += len(piece)

    for m in pattern.finditer(layer.text):
        add(layer.text[at : m.start()], at, m.start(), False)
        add(decode(m[0]), *m.span(), True)
        at = m.end()
    if not at:
        return None
    add(layer.text[at:], at, len(layer.text), False)
    return Layer("".join(pieces), origins, layer.nested)


def scan(text: str, plain: list[tuple[str, int, int]] | None = None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret of a text, those in decoded layers included.

    A secret of a decoded layer has the span of the characters that it was decoded from.
    ``plain``: what ``find`` gives for the text, if that is known.
    """
    found, seen, work = set(find(text) if plain is None else plain), {(text, (0, len(text)))}, deque([Layer(text, None)])
    while work:
        layer = work.popleft()
        if layer.origins is not None:
            found |= {(kind, *layer.source(a, b)) for kind, a, b in find(layer.text)}
        new = [] if layer.origins is None else _unpacked(layer, found)
        if "%" in layer.text:
            new.append(_rewritten(layer, _URL, _unquote))
            if "+" in layer.text and new[-1] and _PACKED.search(new[-1].text):  # form data have + for blanks
                new.append(_rewritten(layer, _FORM, lambda run: _unquote(run.replace("+", " "))))
        if "\\u" in layer.text:
            new.append(_rewritten(layer, _UNICODE, _unescape))
        if "\0" in layer.text:
            new.append(_rewritten(layer, _WIDE, lambda run: run.replace("\0", "")))
        new += _base64_layers(layer)
        for inner in new:
            if inner is None:
                continue
            met = inner.text, inner.source(0, len(inner.text))
            if met not in seen:  # only the same text from the same place gives nothing new
                seen.add(met)
                work.append(inner)
    order = {kind: i for i, kind in enumerate((*KINDS, "packed"))}
    return sorted(found, key=lambda f: (f[1], order[f[0]], f[2]))


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``plain_secrets`` and ``secrets``, both lists of (kind, start, end).

    The first holds what stands in the text as it is, the second also what appears after
    decoding.  Spans count characters, ends exclusive, ordered by start.  A null or empty
    text has empty lists.  Columns of these names are replaced, all rows are kept.
    """

    @F.arrow_udf(f"plain {_SPANS}, every {_SPANS}")
    def spans(texts: pa.Array) -> pa.Array:
        rows = [t or "" for t in texts.to_pylist()]
        as_list = lambda found: pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in found], _SPAN_TYPE)
        plain = [find(t) for t in rows]
        every = [scan(t, known) for t, known in zip(rows, plain)]
        return pa.StructArray.from_arrays([as_list(plain), as_list(every)], ["plain", "every"])

    kept = [c for c in docs.columns if c not in ("plain_secrets", "secrets")]
    return (
        docs.select(*kept, spans(text).alias("_found"))
        .select(*kept, F.col("_found.plain").alias("plain_secrets"), F.col("_found.every").alias("secrets"))
    )
