"""Format reply trees as training conversations.

Messages that answer one another form trees.  Every way from a tree's first message to one
without an answer is a branch.  Branches are found by self-joins that double their reach,
so a branch of n messages takes log2(n) joins.  They are ranked by score, and each chosen
one is written as one conversation with a mask of the text to learn from.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsight.session import checkpoint


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``turn_start role role_end text turn_end``.

    Inside roles and texts a backslash goes after the first character of every control
    string, and one more if backslashes stand there already, so the markers stay unique
    and ``unescape`` gives back the text as it was.
    """

    turn_start: str = "<s>[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    learn_from: str = "assistant"

    def _places(self, slash: str) -> str:
        return "|".join(rf"(?<={re.escape(c[0])}){slash}(?=\\*{re.escape(c[1:])})" for c in self.controls)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._places("")), F.lit(r"\\"))

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._places(r"\\")), F.lit(""))

    def turns(self, formatted: Column) -> Column:
        """The turns read back from a conversation: a list of (role, text)."""
        written = F.split(formatted, re.escape(self.turn_end))

        def turn(t: Column) -> Column:
            parts = F.split(t, re.escape(self.role_end))
            role = F.substr(parts[0], F.lit(len(self.turn_start) + 1))
            return F.struct(self.unescape(role).alias("role"), self.unescape(parts[1]).alias("text"))

        return F.transform(F.slice(written, 1, F.size(written) - 1), turn)

    def learned(self, formatted: Column, spans: Column) -> Column:
        """All text under the mask, as it was before escaping."""
        texts = F.transform(spans, lambda s: self.unescape(F.substr(formatted, s.start + 1, s.end - s.start)))
        return F.array_join(texts, "")


def branches(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, height) for every message on the way from every leaf up to its root.

    ``messages`` has the columns tree, node and parent.  A parent that isn't in the tree
    counts as none.  Messages whose parents form a circle have no root and are on no branch.
    """
    nodes = checkpoint(messages.select("tree", "node", "parent"))
    parents = nodes.select("tree", F.col("node").alias("parent"))
    up = nodes.where("parent is not null").join(parents, ["tree", "parent"], "left_semi").select("tree", "node", "parent")
    answered = up.select("tree", F.col("parent").alias("node"))
    reached = nodes.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height"))
    reach, before = 1, None
    while (left := (up := checkpoint(up)).count()) and left != before:
        higher = reached.join(up, ["tree", "node"]).select("tree", "leaf", F.col("parent").alias("node"), (F.col("height") + reach).alias("height"))
        reached = checkpoint(reached.unionByName(higher))
        above = up.select("tree", F.col("node").alias("parent"), F.col("parent").alias("top"))
        # the count of nodes with an ancestor this far up falls until only circles are left
        up, reach, before = up.join(above, ["tree", "parent"]).select("tree", "node", F.col("top").alias("parent")), reach * 2, left
    if left:
        endless = up.select("tree", "node")
        reached = reached.join(reached.join(endless, ["tree", "node"]).select("tree", "leaf").distinct(), ["tree", "leaf"], "left_anti")
    return reached


def format_branches(messages: DataFrame, template: ChatTemplate = ChatTemplate(), *, per_tree: int | None = None) -> DataFrame:
    """One row per chosen branch: tree, leaf, branch_rank, branch_score, formatted, loss_spans.

    ``messages`` has the columns tree, node, parent, role, text and score; others are
    ignored.  Nodes are unique in their tree.  Null roles and texts are empty, null scores
    are 0.  Branches rank by mean score, ties by their leaf; ``per_tree`` keeps the best ones
    (default: all).  ``loss_spans`` lists the (start, end) of the texts to learn from, in
    characters of ``formatted``, ends exclusive.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    head = F.concat(F.lit(template.turn_start), template.escape(empty("role")), F.lit(template.role_end))
    turns = messages.select(
        "tree",
        "node",
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        (empty("role") == template.learn_from).alias("learn"),
        head.alias("head"),
        template.escape(empty("text")).alias("body"),
    )
    on_branches = branches(messages)
    scores = on_branches.join(turns.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("branch_score"))
    best_first = Window.partitionBy("tree").orderBy(F.desc("branch_score"), "leaf")
    ranked = scores.withColumn("branch_rank", F.row_number().over(best_first))
    if per_tree is not None:
        ranked = ranked.where(F.col("branch_rank") <= per_tree)

    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("height"))
    length = F.char_length("head") + F.char_length("body") + len(template.turn_end)
    placed = (
        on_branches.join(ranked, ["tree", "leaf"])
        .join(turns.drop("score"), ["tree", "node"])
        .withColumn("end", F.sum(length).over(so_far) - len(template.turn_end))
        .withColumn("start", F.col("end") - F.char_length("body"))
    )
    turn = F.struct((-F.col("height")).alias("at"), F.concat("head", "body", F.lit(template.turn_end)).alias("written"), "learn", "start", "end")
    whole = placed.groupBy("tree", "leaf", "branch_rank", "branch_score").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "tree",
        "leaf",
        "branch_rank",
        "branch_score",
        F.array_join(F.col("turns.written"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.learn), lambda t: F.struct(t.start.alias("start"), t.end.alias("end"))).alias("loss_spans"),
    )


def conversation_messages(rows: DataFrame) -> DataFrame:
    """Conversations stored turn by turn as trees in which every row answers the one before it.

    Rows of a conversation go by turn (null first), then role and text, so repeated turns
    stay and have a fixed order.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return rows.select("conv_id", "turn", "role", "text").withColumn("node", F.row_number().over(in_order)).select(
        F.col("conv_id").alias("tree"),
        "node",
        F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def conversation_digests(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations and describe each by what can be read back from its text.

    ``turns_sha256`` covers role, newline, text, newline of every turn; the ``loss``
    columns cover the text under the mask.
    """
    written = format_branches(conversation_messages(rows), template)
    read = written.select(
        F.col("tree").alias("conv_id"),
        "formatted",
        template.turns(F.col("formatted")).alias("turns"),
        template.learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
