"""Token counts of whole texts by a tokenizer compiled to a finite-state machine.

Texts of ordinary length are counted where they are.  A longer one is cut into chunks that
are spread over the cluster.  What a chunk does to the machine's state is a *state map*;
maps compose, so the maps of a text's chunks, found in parallel, give the whole count.
"""

from __future__ import annotations

import re
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.llm.token_machine import Machine, added_tokens

#: Texts of more characters than this are cut into chunks of this size.
CHUNK_CHARS = 1 << 17

#: After a letter or digit and a space, the machine's state no longer depends on what came before.
_RESET = re.compile(r"\w ")

#: What a chunk does: the text up to its first reset, the tokens between its first and last
#: reset (None: it has no reset), and the text after the last one.
StateMap = tuple[str, int | None, str]


@lru_cache(maxsize=1)
def machine(definition: str) -> Machine:
    """One machine per Python worker, kept from task to task."""
    return Machine(definition)


def state_map(m: Machine, chunk: str) -> StateMap:
    first = _RESET.search(chunk)
    if not first:
        return chunk, None, ""
    last = max(chunk.rfind(" ", 0, i.end()) for i in _last_resets(chunk))
    reset = m.after_space.start
    return chunk[: first.end()], m.run(chunk[first.end() : last + 1], reset)[1], chunk[last + 1 :]


def _last_resets(chunk: str):
    """The last reset, looked for from the end in growing pieces."""
    size = 256
    while True:
        start = max(0, len(chunk) - size)
        found = list(_RESET.finditer(chunk, start))
        if found or not start:
            return found[-1:]
        size *= 4


def compose(m: Machine, left: StateMap, right: StateMap) -> StateMap:
    """The state map of two neighbouring stretches of text."""
    (head, count, tail), (next_head, next_count, next_tail) = left, right
    if count is None:
        return head + next_head, next_count, next_tail
    if next_count is None:
        return head, count, tail + next_head
    return head, count + m.run(tail + next_head, m.after_space.start)[1] + next_count, next_tail


def finish(m: Machine, whole: StateMap) -> int:
    """Tokens of a text whose chunks' maps have been composed."""
    head, count, tail = whole
    at, tokens = m.run(head)
    if count is not None:
        at, more = m.run(tail, at)
        tokens += count + more
    return tokens + m.end(at)


def count_tokens(
    docs: DataFrame, definition: str, *, key: str = "doc_id", text: str = "text", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """(key, n_bytes, n_tokens), one row per row of ``docs``.

    ``definition`` is the content of a tokenizer file (byte-level BPE).  Counts equal those
    of the tokenizer library without special tokens around the text; the names of added
    tokens inside a text count as one token, as by its default.  A null text has no bytes
    and no tokens.  Other columns are ignored, repeated rows stay, null keys are kept.
    """

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        m = machine(definition)
        return pa.array([m.count(t) for t in texts.to_pylist()], pa.int64())

    @F.arrow_udf("head string, count long, tail string")
    def maps(chunks: pa.Array) -> pa.Array:
        m = machine(definition)
        found = [state_map(m, c) for c in chunks.to_pylist()]
        return pa.array([{"head": h, "count": n, "tail": t} for h, n, t in found], _MAP_TYPE)

    @F.arrow_udf("long")
    def composed(parts: pa.Array) -> pa.Array:
        m = machine(definition)
        maps_of = lambda row: [(p["map"]["head"], p["map"]["count"], p["map"]["tail"]) for p in row]
        return pa.array([finish(m, reduce(lambda a, b: compose(m, a, b), maps_of(row))) for row in parts.to_pylist()], pa.int64())

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.char_length("text") > chunk_chars
    short = rows.where(~is_long).select("key", "n_bytes", tokens("text").alias("n_tokens"))

    added = added_tokens(definition)
    pieces = F.split("text", added.pattern, -1) if added else F.array("text")
    chunks = (
        rows.where(is_long)
        .withColumn("row", F.monotonically_increasing_id())
        .select("key", "row", "n_bytes", F.posexplode(pieces).alias("piece", "text"))
        .select("key", "row", "n_bytes", "piece", F.posexplode(_chunks("text", chunk_chars)).alias("chunk", "text"))
        .repartition("row", "piece", "chunk")
    )
    long = (
        chunks.select("key", "row", "n_bytes", "piece", F.struct("chunk", maps("text").alias("map")).alias("part"))
        .groupBy("key", "row", "n_bytes", "piece")
        .agg(F.array_sort(F.collect_list("part")).alias("parts"))
        .withColumn("n_tokens", composed("parts"))
        .groupBy("key", "row", "n_bytes")
        .agg((F.sum("n_tokens") + F.count("piece") - 1).alias("n_tokens"))
        .select("key", "n_bytes", "n_tokens")
    )
    return short.unionByName(long).withColumnRenamed("key", key)


_MAP_TYPE = pa.struct([("head", pa.string()), ("count", pa.int64()), ("tail", pa.string())])


def _chunks(text: str, size: int):
    """The text in pieces of ``size`` characters, one empty piece if it is empty."""
    cut = F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % size), F.lit(0))
    return F.when(F.col(text) == "", F.array(F.lit(""))).otherwise(cut)
