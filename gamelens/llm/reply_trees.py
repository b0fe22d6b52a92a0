"""Chat formatting: the best-scored paths of reply trees, written as conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.llm.storage import stored

# Around each turn: "### role: text </turn>\n".
OPEN, AFTER_ROLE, CLOSE = "### ", ": ", " </turn>\n"
# Control strings inside roles and texts, and what is written for them.  The
# backslash comes first: after it, one always begins a code of two characters.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"))
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"))


def escape(text: Column, codes: tuple = ESCAPES) -> Column:
    for plain, code in codes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, codes: tuple = ESCAPES) -> Column:
    for plain, code in reversed(codes):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def best_branches(nodes: DataFrame, branches: int | None = 1) -> DataFrame:
    """Root-to-leaf paths of reply trees: (tree, leaf, rank, node, depth).

    ``nodes`` has ``tree``, ``node``, ``parent`` (null at a root) and ``score``
    (null: 0).  A branch scores the mean of its nodes; the best is ranked 1 and
    ties go to the smaller leaf id.  ``branches`` limits the paths of a tree;
    None keeps all.  Every self-join doubles the distance that nodes look
    upwards, so a path of 400 turns takes nine of them.  A node whose parent is
    missing counts as a root.
    """
    parents = nodes.select("tree", F.col("node").alias("up"))
    jumps = nodes.select("tree", "node", F.col("parent").alias("up"),
                         F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    jumps = jumps.join(parents.withColumn("known", F.lit(True)), ["tree", "up"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("up")).alias("up"), "total", F.lit(1).cast("long").alias("depth"))
    ladder = [stored(jumps, "jumps")]  # step k: the ancestor 2**k above
    while not ladder[-1].filter("up is not null").isEmpty():
        low, high = ladder[-1].alias("a"), ladder[-1].alias("b")
        ladder.append(stored(low.join(high, (F.col("a.tree") == F.col("b.tree")) & (F.col("a.up") == F.col("b.node")),
                                      "left").select(
            "a.tree", "a.node", "b.up", (F.col("a.total") + F.coalesce("b.total", F.lit(0.0))).alias("total"),
            (F.col("a.depth") + F.coalesce("b.depth", F.lit(0))).alias("depth")), "jumps"))
    leaves = ladder[-1].join(ladder[0].filter("up is not null").select("tree", F.col("up").alias("node")).distinct(),
                             ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "node")
    leaves = leaves.withColumn("rank", F.row_number().over(best))
    if branches is not None:
        leaves = leaves.filter(F.col("rank") <= branches)
    leaves = stored(leaves.select("tree", F.col("node").alias("leaf"), "rank", "node", "depth"), "leaves")
    paths = leaves.filter("depth = 1")
    ends = leaves.filter(F.lit(False))
    # From the longest step down, each path joining at the longest that it has room for.
    for k, step in reversed(list(enumerate(ladder[:-1]))):
        ends = ends.union(leaves.filter((F.col("depth") > 2 ** k) & (F.col("depth") <= 2 ** (k + 1))))
        here = F.struct("node", "depth")
        above = F.struct(F.col("up").alias("node"), (F.col("depth") - 2 ** k).alias("depth"))
        ends = ends.join(step.filter("up is not null").select("tree", "node", "up"), ["tree", "node"], "left").select(
            "tree", "leaf", "rank", F.inline(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))))
    return paths.union(ends)


def format_paths(turns: DataFrame) -> DataFrame:
    """One conversation per (tree, leaf): ``text`` and ``loss_spans``.

    ``turns`` has tree, leaf, depth, role and text (nulls: empty).  The spans
    (start, length; code points from 0) cover exactly the assistant's texts.
    """
    turn = F.struct("depth", escape(F.coalesce("role", F.lit("")), ROLE_ESCAPES).alias("role"),
                    escape(F.coalesce("text", F.lit(""))).alias("text"), (F.col("role") == "assistant").alias("loss"))
    grouped = turns.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    fixed = len(OPEN) + len(AFTER_ROLE)
    length = lambda t: F.length(t["role"]) + F.length(t["text"]) + fixed + len(CLOSE)
    step = lambda acc, t: F.struct(
        (acc["at"] + length(t)).alias("at"),
        F.when(t["loss"], F.concat(acc["spans"], F.array(F.struct(
            (acc["at"] + F.length(t["role"]) + fixed).alias("start"), F.length(t["text"]).alias("length")))))
        .otherwise(acc["spans"]).alias("spans"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))
    return grouped.select(
        "tree", "leaf",
        F.array_join(F.transform("turns", lambda t: F.concat(
            F.lit(OPEN), t["role"], F.lit(AFTER_ROLE), t["text"], F.lit(CLOSE))), "").alias("text"),
        F.aggregate("turns", start, step)["spans"].alias("loss_spans"))


def parse_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""
    pieces = F.filter(F.split(text, CLOSE), lambda p: p != "")
    colon = lambda p: F.instr(p, AFTER_ROLE)
    return F.transform(pieces, lambda p: F.struct(
        unescape(p.substr(F.lit(len(OPEN) + 1), colon(p) - len(OPEN) - 1), ROLE_ESCAPES).alias("role"),
        unescape(p.substr(colon(p) + len(AFTER_ROLE), F.length(p))).alias("text")))


def chat_conversations(nodes: DataFrame, branches: int | None = 1) -> DataFrame:
    """Format the best branches of reply trees (tree, node, parent, score, role, text).

    Returns tree, leaf, text and loss_spans.  Only the columns named are used.
    An empty table gives no rows; a (tree, node) that occurs twice is an error
    of the input and yields its turn twice.
    """
    paths = best_branches(nodes.select("tree", "node", "parent", "score"), branches)
    return format_paths(paths.join(nodes.select("tree", "node", "role", "text"), ["tree", "node"]))


def thread_nodes(messages: DataFrame) -> DataFrame:
    """Reply trees of plain conversations (conv_id, turn, role, text): each turn answers the one before.

    Rows of one conversation are ordered by turn, then role and text, nulls first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return messages.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("node"),
                           "role", "text").withColumn(
        "parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format plain conversations and digest what can be read back from the output."""
    out = chat_conversations(thread_nodes(messages))
    turns = parse_turns(F.col("text"))
    loss = unescape(F.array_join(F.transform("loss_spans", lambda s: F.col("text").substr(s["start"] + 1, s["length"])), ""))
    return out.select(F.col("tree").alias("conv_id"), turns.alias("turns"), loss.alias("loss"), "text").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join(F.transform(
            "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), "UTF-8"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
