"""The prefix tree of many conversations: how often each beginning occurs, and what sharing it saves.

Equal conversations are collapsed into one sequence with a weight.  A sequence
that begins another one isn't a leaf.  Every beginning of the sequences is a
node, which adds up the weights of those that pass through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.graphs import group_starts
from gamelens.llm.storage import stored
from gamelens.operators.sequences import running

NODE = ["depth", "k1", "k2"]  # depth, and a 128-bit digest of the turns up to it
BLOCK = 1000                  # turns of one conversation that a task orders together


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their ``place`` in the conversation, from 1; null roles and texts become empty.

    They are ordered by turn, then role and text, nulls first.
    """
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62)))
    return running(turns, ["conv_id"], block, ["turn", "role", "text"], {"place": ("sum", F.lit(1).cast("long"))})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and the conversations that end at each: ``(nodes, ends)``.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) adds
    those that have no turns.  A node is a distinct sequence of first turns; the
    root has none.  ``nodes`` has its key (depth, k1, k2) and

    * ``conv_id``: the smallest id among the conversations that begin with it;
    * ``parent_conv_id``: the same of the node above, null at the root;
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that begin with
      it, nodes right below it, nodes below it (or itself) without any below;
    * ``saved_tokens``: words that need not be repeated if each node below it,
      itself included, is stored once instead of once a conversation.

    ``ends`` has one row per conversation: the key of its last node and conv_id.
    Words are what lies between ASCII white space.  Turns are ordered as by
    :func:`number_turns`, and repeated rows are turns of their own.  Rows
    without a conv_id are left out.  Without any conversation there are no nodes.
    """
    turns = number_turns(turns.filter("conv_id is not null"))
    row = turns.select("conv_id", F.col("place").alias("depth"), F.xxhash64("place", "role", "text").alias("t1"),
                       F.xxhash64("text", "role", "place").alias("t2"),
                       F.size(F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"))).alias("words"))
    row = stored(row, "turns")
    whole = row.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.bit_xor("t1").alias("k1"), F.bit_xor("t2").alias("k2"))
    if conversations is not None:
        none = conversations.select("conv_id").filter("conv_id is not null").distinct().join(whole, "conv_id", "left_anti")
        whole = whole.union(none.selectExpr("conv_id", "0L", "0L", "0L"))
    ends = stored(whole.select(*NODE, "conv_id"), "ends")
    sequences = stored(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "sequences")

    # The beginnings of each distinct sequence, the empty one included, under the id of its first conversation.
    kept = row.join(sequences.select("conv_id", "weight", F.col("depth").alias("last")), "conv_id")
    block = F.floor(F.col("depth") / BLOCK)
    paths = running(kept, ["conv_id"], block, ["depth"], {"k1": ("xor", F.col("t1")), "k2": ("xor", F.col("t2"))})
    paths = stored(paths.select(*NODE, "conv_id", "weight", "words", "last", F.col("k1").bitwiseXOR(F.col("t1")).alias("up1"),
                                F.col("k2").bitwiseXOR(F.col("t2")).alias("up2"))
                   .union(sequences.selectExpr("0L", "0L", "0L", "conv_id", "weight", "0", "depth", "null", "null")), "paths")
    inner = paths.filter("depth < last").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = stored(paths.join(leaves, "conv_id", "left").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.max("words").alias("words"), F.max("up1").alias("up1"), F.max("up2").alias("up2")), "nodes")

    # Each node counts its savings on the path of its first conversation.  Below
    # a node lie all nodes of the paths through it, from its own depth on.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    saved = paths.select(*NODE, "conv_id").join(own, ["conv_id", "depth"], "left").select(
        *NODE, "conv_id", F.coalesce("saved", F.lit(0)).alias("saved"), (-F.col("depth")).alias("height"))
    below = running(saved, ["conv_id"], F.floor(F.col("height") / BLOCK), ["height"], {"below": ("sum", F.col("saved"))})
    below = below.groupBy(*NODE).agg(F.sum("below").alias("saved_tokens"))
    above = nodes.filter("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("up1").alias("k1"), F.col("up2").alias("k2"))
    children = above.groupBy(*NODE).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(below, NODE).join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))),
                   "counted")
    return _with_parents(nodes).select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def _with_parents(nodes: DataFrame, parts: int = 1000) -> DataFrame:
    """Add the ``conv_id`` of the node above.

    At most ``parts`` nodes have more than that part of all nodes right below
    them.  These few are broadcast, so no task gets all rows below one node.
    """
    parents = nodes.filter("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("up1"), F.col("k2").alias("up2"),
                                                    F.col("conv_id").alias("parent_conv_id"), "n_children")
    most, key = nodes.count() / parts, ["depth", "up1", "up2"]
    large = F.broadcast(parents.filter(F.col("n_children") > most).drop("n_children"))
    few = parents.filter(F.col("n_children") <= most).drop("n_children")
    return nodes.join(large, key).unionByName(nodes.join(large, key, "left_anti").join(few, key, "left"))


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the decimal ids that end there, ascending and joined by commas.

    A digest is made in order, so the ids of one node pass through one task;
    they are read batch by batch and never held together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done, starts = [], [*group_starts(batch, NODE).tolist(), batch.num_rows]
            for i, j in zip(starts[:-1], starts[1:]):
                here = tuple(batch.column(c)[i].as_py() for c in NODE)
                ids = ",".join(map(str, batch.column("conv_id").slice(i, j - i).to_pylist())).encode()
                if here == node:
                    digest.update(b"," + ids)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256(ids)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], names=[*NODE, "ends_sha256"])
    return ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        run, "depth long, k1 long, k2 long, ends_sha256 string")


def node_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes with the digest of the conversations that end at each; without any, that of an empty string."""
    return nodes.join(end_digests(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
