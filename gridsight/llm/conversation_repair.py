"""Repair the order of turns in damaged conversations with the cheapest edits.

A sound conversation is empty, or alternates between user and assistant, the assistant
last, perhaps after one system turn.  Keeping a turn costs nothing, giving it another role 2,
deleting it 3 and inserting an empty one 2; a kept turn that breaks off costs 1.  Blank and
repeated turns must go.

The search is iterative-deepening A*: depth-first in the alphabetical order of the edits, never
above a cost bound, which rises until a path fits.  The first path found is the answer: the
cheapest, and of the cheapest the first in the alphabet.  States that failed are remembered
with the budget they had.  Long conversations are searched in portions, from the last to the
first, so the work grows with their length.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns that one search looks at.
PORTION = 32
DELETE, INSERT, RENAME, BROKEN = 3, 2, 2, 1
#: What counts as white space, for ``rtrim``.
SPACE = " \t\n\x0b\f\r"
#: The cheapest end after each last role ("": no turn yet): its cost and its edits.
ENDS = {"": (0, ""), "s": (4, "II"), "u": (2, "I"), "a": (0, "")}


def _portion(turns: str, start: str, ends: dict[str, tuple[int, str]]) -> tuple[int, str]:
    """The cheapest edits of ``turns`` after the role ``start``, with what follows them."""
    least = [min(cost for cost, _ in ends.values())]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn == "-" else BROKEN if turn.isupper() else 0))
    least.reverse()  # no path from turn i to the end costs less than least[i]
    bound = least[0]
    while True:
        failed: dict[tuple[int, str], int] = {}
        above = math.inf  # by how much the cheapest path cut off exceeded the bound

        def search(i: int, role: str, budget: int) -> str | None:
            nonlocal above
            if i == len(turns):
                cost, edits = ends[role]
                above = min(above, cost - budget) if cost > budget else above
                return edits if cost <= budget else None
            if failed.get((i, role), -1) >= budget:
                return None
            turn, due = turns[i], "a" if role == "u" else "u"
            steps = [("D", DELETE, i + 1, role), ("I", INSERT, i, due)]
            if turn != "-":
                broken = BROKEN if turn.isupper() else 0
                if turn.lower() == due or (role == "" and turn.lower() == "s"):
                    steps.append(("K", broken, i + 1, turn.lower()))
                steps.append(("R", RENAME + broken, i + 1, due))
            for edit, cost, after, then in steps:
                left = budget - cost
                if left < least[after]:
                    above = min(above, least[after] - left)
                elif (rest := search(after, then, left)) is not None:
                    return edit + rest
            failed[i, role] = budget
            return None

        if (found := search(0, start, bound)) is not None:
            return bound, found
        bound += above


def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, edits) of a conversation with one letter per turn.

    ``s``, ``u``, ``a`` are its roles, ``o`` is any other; a capital marks a turn that breaks
    off, ``-`` one that must go.  Edits are D(elete), I(nsert), K(eep) and R(ename).
    """
    ends, first = ENDS, (len(turns) - 1) // PORTION * PORTION
    for at in range(first, 0, -PORTION):
        ends = {role: _portion(turns[at : at + PORTION], role, ends) for role in ENDS}
    return _portion(turns[:PORTION], "", ends)


def _edited(turns: str) -> dict:
    """Cost, edits, and for each turn of the result its old place (null: new) and its new role (null: as it was)."""
    cost, edits = cheapest_edits(turns)
    places, roles, i, last = [], [], 0, ""
    for edit in edits:
        due = "a" if last == "u" else "u"
        if edit != "D":
            last = turns[i].lower() if edit == "K" else due
            places.append(None if edit == "I" else i)
            roles.append(None if edit == "K" else {"u": "user", "a": "assistant"}[due])
        i += edit != "I"
    return {"cost": cost, "audit": edits, "places": places, "roles": roles}


_EDITED = "cost bigint, audit string, places array<int>, roles array<string>"
_ARROW = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("places", pa.list_(pa.int32())), ("roles", pa.list_(pa.string()))])


def repair(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of (conv_id, turn, role, text), with its faults and its repaired turns.

    ``gaps`` counts numbers missing between the turns.  ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault: no text; role and text as in an earlier
    turn; no full stop, exclamation or question mark at the end.  ``illegal`` counts
    neighbours whose roles can't follow one another.  ``cost``, ``audit`` (one letter per edit)
    and ``turns`` (role, text) are the repair.

    Turns stand in the order of ``turn``, null first, then of role and text.  A null role or
    text counts as one space.  Other columns are passed over.  A result row holds its whole
    conversation, as a training example does; so conversations must fit into a row.
    """
    spoken = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    end = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    # one shuffle serves the window and the grouping
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(end == "", "blank").when(seen, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    flagged = spoken.repartition("conv_id").withColumn("fault", fault).withColumn("repeat", F.coalesce(F.col("fault") == "duplicate", F.lit(False)))
    turn = F.struct("turn", "role", "text", "repeat", initial.alias("initial"), code.alias("code"))
    count = lambda name: F.count(F.when(F.col("fault") == name, 1)).alias(name)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    whole = flagged.groupBy("conv_id").agg(
        gaps.cast("long").alias("gaps"), *map(count, ["blank", "duplicate", "truncated"]), F.sort_array(F.collect_list(turn)).alias("old")
    )

    @F.arrow_udf(_EDITED)
    def edited(codes: pa.Array) -> pa.Array:
        return pa.array([_edited(turns) for turns in codes.to_pylist()], _ARROW)

    def follows_wrongly(turn: Column, i: Column) -> Column:
        return (i > 0) & ~F.concat(F.get("old", i - 1)["initial"], turn["initial"]).isin("su", "ua", "au")

    planned = whole.withColumn("edit", edited(F.array_join(F.transform("old", lambda t: t["code"]), "")))
    new_turn = lambda e: F.struct(
        F.coalesce(e["roles"], F.get("old", e["places"])["role"]).alias("role"),
        F.coalesce(F.get("old", e["places"])["text"], F.lit("")).alias("text"),
    )
    return planned.select(
        "conv_id",
        *("gaps", "blank", "duplicate", "truncated"),
        F.size(F.filter("old", follows_wrongly)).cast("long").alias("illegal"),
        *("edit.cost", "edit.audit"),
        F.transform(F.arrays_zip("edit.places", "edit.roles"), new_turn).alias("turns"),
    )
