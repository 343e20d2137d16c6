"""Text operators against the tokenizer library, round trips and plain versions."""

import base64
import bz2
import gzip
import lzma
import os
import random
import zlib
from urllib.parse import quote, quote_plus

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridsight.llm import language, pieces, secrets, token_counts
from gridsight.llm.jobs import PIECE_MODEL, TOKENIZER, tokenizer_file
from gridsight.llm.token_machine import Machine

# made up for the tests: contractions, white space of all kinds, added tokens, rare characters
ODD_TEXTS = [
    None, "", " ", "  \n y", "don't 'tis we're 'REx 'r 'l ll've", "a<|endoftext|>b<|endoftext|>", "a  b  c\t\t d",
    "½ ² x2 3rd ▁ \U0001f600漢字", "word " * 500, "x" * 3000, "'ra'r' ' 's", "one\r\ntwo\x85three",
]


def documents(spark, texts):
    """Rows with a column that the operators also use as a name."""
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")


@pytest.mark.parametrize("chunk", [7, 1 << 17])
def test_token_counts_equal_the_library(spark, chunk):
    definition = tokenizer_file(TOKENIZER).decode()
    library = Tokenizer.from_str(definition)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents(spark, ODD_TEXTS), definition, chunk_chars=chunk).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD_TEXTS)}


def test_random_texts_count_as_in_the_library():
    definition = tokenizer_file(TOKENIZER).decode()
    machine, library, rng = Machine(definition), Tokenizer.from_str(definition), random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice("aehst'rlvemd  \n.,1é漢") for _ in range(rng.randrange(40)))
        assert machine.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_pieces_decode_to_the_same_text(spark):
    model = tokenizer_file(PIECE_MODEL)
    rows = pieces.decode(pieces.encode(documents(spark, ODD_TEXTS), model), model).collect()
    assert [r.decoded for r in sorted(rows, key=lambda r: r.doc_id)] == ODD_TEXTS
    assert all(r.n_tokens == "extra" for r in rows)
    assert pieces.encode(documents(spark, ODD_TEXTS).limit(0), model).count() == 0


def test_segmentation_has_the_best_score():
    p = pieces.Pieces(tokenizer_file(PIECE_MODEL))
    bytes_ = set(p.byte_ids.tolist())
    score = {w: s for i, (w, s) in enumerate(zip(p.written, p.scores)) if w and i not in bytes_}
    rng = random.Random(2)
    words = ["".join(rng.choice("thesandix") for _ in range(rng.randrange(1, 14))) for _ in range(300)]
    for word, ids in zip(words, p.segment(words)):
        data, best = word.encode(), [0.0]
        for j in range(1, len(data) + 1):
            best.append(max(best[i] + score[data[i:j]] for i in range(j) if data[i:j] in score))
        assert p.scores[np.frombuffer(ids, np.int32)].sum() == pytest.approx(best[-1])


def test_language_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.identify(docs.where(held_out), language.train(docs.where(~held_out)))
    right, least, most = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("lang_score"), F.max("lang_score")).first()
    assert right > 0.97 and 0 <= least <= most <= 1


def test_language_without_letters_or_training_rows(spark):
    docs = documents(spark, [None, "", "12 !?", "² ½ 3", "abc"]).withColumn("lang", F.lit("xx"))
    predicted = lambda model: [r.lang_pred for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert predicted(language.train(docs)) == ["und", "und", "und", "und", "xx"]
    assert predicted(language.train(docs.limit(0))) == ["und"] * 5


# made up for the tests, not a real credential
SECRET = "token=Zm9vYmFyYmF6cXV4"


def test_secrets_in_encoded_layers():
    plain = f"see {SECRET} there"
    assert secrets.scan(plain) == [("assign", 4, 4 + len(SECRET))]
    inner = base64.b64encode(gzip.compress(plain.encode())).decode()
    for layer in (base64.b64encode(plain.encode()).decode(), inner, base64.b64encode(inner.encode()).decode()):
        assert ("assign", 3, 3 + len(layer)) in secrets.scan(f"a: {layer} b")
    assert any(kind == "assign" for kind, *_ in secrets.scan("x " + quote(SECRET, safe="")))
    escaped = "".join(f"\\u{ord(c):04x}" for c in SECRET)
    assert ("assign", 0, len(escaped)) in secrets.scan(escaped)


def test_every_copy_of_an_encoded_secret_is_found():
    layer = base64.b64encode(SECRET.encode()).decode()
    n = len(layer)
    assert secrets.scan(f"{layer} and {layer}") == [("assign", 0, n), ("assign", n + 5, 2 * n + 5)]
    twice = base64.b64encode(layer.encode()).decode()
    n = len(twice)
    assert secrets.scan(f"{twice} and {twice}") == [("assign", 0, n), ("assign", n + 5, 2 * n + 5)]


def test_base64_after_other_text_and_over_several_lines():
    layer = base64.b64encode(f"see {SECRET} there".encode()).decode()
    for before in ("blob=", "?data=", "/v1/", "--data-"):
        found = secrets.scan(f"{before}{layer}&x")
        assert any(kind == "assign" and a <= len(before) and b == len(before) + len(layer) for kind, a, b in found), before
    random_bytes = random.Random(3).randbytes(300)
    for width in (64, 76):
        for data in (b"." * (width * 3 // 4 - 10) + SECRET.encode() + b" " * 100, gzip.compress(random_bytes + SECRET.encode())):
            layer = base64.b64encode(data).decode()
            lines = [layer[i : i + width] for i in range(0, len(layer), width)]
            for line_break in ("\n", "\r\n", "\n    ", "\\n"):
                for before in ("", "blob=", "a: ", "key\n"):
                    text = before + line_break.join(lines)
                    end = len(text) if data[0] == 0x1F else len(before + line_break.join(lines[:2]))
                    assert any(k == "assign" and a <= len(before) and b == end for k, a, b in secrets.scan(text + " b")), text
    one_per_line = "\n".join([base64.b64encode(f"{SECRET}.".encode()).decode()] * 3)
    assert len({a for _, a, _ in secrets.scan(one_per_line)}) == 3


def test_decoded_bytes_of_all_kinds_are_searched():
    found = lambda text: [(a, b) for kind, a, b in secrets.scan(text) if kind == "assign"]
    encoded = lambda data: base64.b64encode(data).decode()
    wide = [f"run 漢 {SECRET} 漢".encode(code) for code in ("utf-16", "utf-16-le", "utf-16-be")]
    packed = [f(SECRET.encode()) for f in (gzip.compress, zlib.compress, bz2.compress, lzma.compress)]
    joined = [f(b"first") + f(SECRET.encode()) for f in (gzip.compress, bz2.compress, lzma.compress)]
    for data in (*wide, *packed, *joined, f"café {SECRET}".encode("latin-1"), f"\x1b[1m{SECRET}\x1b[0m".encode()):
        assert found(f"a: {encoded(data)} b") == [(3, 3 + len(encoded(data)))], data
        escaped = "".join(f"%{byte:02X}" for byte in data)
        assert found(f"a: {escaped} b") == [(3, 3 + len(escaped))], data
        for text in (quote(data), quote_plus(data)):
            assert found(f"a: {text} b"), data
    assert found(encoded(gzip.compress(SECRET.encode())[:-8]))  # cut off
    escaped = "".join(f"%{byte:02X}" for byte in b"\0" + SECRET.encode() + b"\0")
    assert found(escaped) == [(0, len(escaped))]


def test_data_that_unpack_too_far_are_reported(monkeypatch):
    monkeypatch.setattr(secrets, "MAX_UNPACKED", 1000)
    layer = base64.b64encode(gzip.compress(b" " * 1001)).decode()
    assert secrets.scan(f"a: {layer} b") == [("packed", 3, 3 + len(layer))]
    assert secrets.scan(base64.b64encode(gzip.compress(b" " * 1000)).decode()) == []


def test_plain_secrets_keep_their_rules():
    assert secrets.find("secret=short: abcdefghijklmnop") == []  # the failing match takes the text up to its end
    assert secrets.find("AKIA" + "A" * 14) == [("access", 0, 18)]
    assert secrets.find("AKIA" + "A" * 13) == []
    assert secrets.find("0123456789abcdef") == [("hex", 0, 16)]


def test_secrets_of_null_and_empty_texts(spark):
    rows = secrets.find_secrets(documents(spark, [None, "", SECRET])).orderBy("doc_id").collect()
    assert [(len(r.plain_secrets), len(r.secrets)) for r in rows] == [(0, 0), (0, 0), (1, 1)]
