"""Reply trees as training conversations: paths from root to leaf, ranked, formatted with a loss mask.

The format is ``<turn ROLE>TEXT</turn>`` and a line feed per message. In roles and texts, the characters
``&``, ``<`` and ``>`` are written as ``&amp;``, ``&lt;`` and ``&gt;``, so no text can end a turn or start
one, and reading back gives exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.llm.storage import stored

ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
TURN = "<turn ([^<>]*+)>([^<]*+)</turn>"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def score_paths(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Per message below a root, the mean score from the root to it; and the jumps that lead back up.

    Messages look up those above them in self-joins that double the reach each time: the n-th jumps (tree_id,
    message_id, above) lead up 2**n messages. Each join has one row per message, however the tree branches.
    A message whose parent is missing is a root. Messages in a circle of parents, and all replies to them, have
    no root and are left out: once a join brings no message to its root, only those are left.
    """
    known = messages.select("tree_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("above"))
    state = stored(messages.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", "above", F.coalesce("score", F.lit(0.0)).alias("total"), F.col("score").isNotNull().cast("long").alias("scored")), "reply-scores")
    jumps, before = [], None
    while (still := state.where("above IS NOT NULL").count()) not in (0, before):
        climbing, before = state.where("above IS NOT NULL"), still
        jumps.append(climbing.select("tree_id", "message_id", "above"))
        upper = state.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("higher"),
                             F.col("total").alias("upper_total"), F.col("scored").alias("upper_scored"))
        climbed = climbing.join(upper, ["tree_id", "above"]).select(
            "tree_id", "message_id", F.col("higher").alias("above"), (F.col("total") + F.col("upper_total")).alias("total"),
            (F.col("scored") + F.col("upper_scored")).alias("scored"))
        state = stored(state.where("above IS NULL").union(climbed), "reply-scores")
    return state.where("above IS NULL").select("tree_id", "message_id", F.try_divide("total", "scored").alias("mean")), jumps


def paths_to(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """The messages from the root to each leaf (tree_id, leaf_id), with their distance from the leaf."""
    paths = leaves.select("tree_id", "leaf_id", F.col("leaf_id").alias("message_id"), F.lit(0).alias("distance"))
    for n, jump in enumerate(jumps):
        further = paths.join(jump, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("above").alias("message_id"), (F.col("distance") + 2**n).alias("distance"))
        paths = stored(paths.union(further), "reply-paths")
    return paths


def format_turns(turns: Column, train_on: str = "assistant") -> Column:
    """A struct of the formatted text and its loss spans, from an array of (role, text).

    A loss span gives the code points (start, length) of one message of the role ``train_on``.
    """
    start = F.struct(F.lit(0).alias("length"), F.array().cast("array<string>").alias("turns"),
                     F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def add(state: Column, turn: Column) -> Column:
        head = F.concat(F.lit("<turn "), escape(turn["role"]), F.lit(">"))
        written = F.concat(head, escape(turn["text"]), F.lit("</turn>\n"))
        span = F.struct((state["length"] + F.length(head)).alias("start"), F.length(escape(turn["text"])).alias("length"))
        return F.struct(
            (state["length"] + F.length(written)).alias("length"), F.array_append(state["turns"], written).alias("turns"),
            F.when(turn["role"] == train_on, F.array_append(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    return F.aggregate(turns, start, add, lambda s: F.struct(F.array_join(s["turns"], "").alias("formatted"), s["loss"].alias("loss")))


def format_replies(messages: DataFrame, keep: int = 1, train_on: str = "assistant") -> DataFrame:
    """The best ``keep`` paths of each reply tree as conversations: tree_id, leaf_id, formatted, loss.

    Needs tree_id, message_id (unique in its tree), parent_id, role, text and score; other columns are left
    out. Paths rank by their mean score, nulls left out; paths without scores come last, ties go to the
    smaller leaf_id. A null role or text is written as an empty one. Messages with a null tree_id form a tree
    of their own. Replies to a circle of messages that answer each other are left out. No rows give no rows.
    """
    tree = F.struct("tree_id").alias("tree_id")  # null trees are equal inside a struct, so joins keep them
    messages = stored(messages.select(tree, "message_id", "parent_id", "role", "text", F.col("score").cast("double")), "messages")
    means, jumps = score_paths(messages)
    parents = messages.select("tree_id", F.col("parent_id").alias("message_id"))
    order = Window.partitionBy("tree_id").orderBy(F.desc_nulls_last("mean"), "leaf_id")
    chosen = (means.join(parents, ["tree_id", "message_id"], "left_anti").withColumnRenamed("message_id", "leaf_id")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep))
    turn = F.struct((-F.col("distance")).alias("place"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        paths_to(stored(chosen, "chosen-leaves"), jumps).join(messages, ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .withColumn("chat", format_turns(F.col("turns"), train_on))
        .select("tree_id.tree_id", "leaf_id", "chat.formatted", "chat.loss")
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.arrays_zip(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1)).alias("role"),
                         F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2)).alias("text"))
    return F.transform(parts, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))


def chain(rows: DataFrame) -> DataFrame:
    """Conversations stored as numbered turns (conv_id, turn, role, text) as reply trees without branches.

    Rows follow by turn, null first; rows of one turn by role and text. Repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order)
    return rows.select(F.col("conv_id").alias("tree_id"), number.alias("message_id"), "role", "text").select(
        "*", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), F.lit(None).cast("double").alias("score"))
