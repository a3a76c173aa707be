"""Merges conversations that begin alike into a trie, and counts what sharing their prefixes saves.

Every distinct sequence of a conversation's first turns is a node.  A running hash over the
turns (128 bits, each turn hashed with its position) names it, so texts are never shuffled.

Totals over subtrees roll up by depth bands of ``height`` levels:

1. Each node sends its values to its ancestors inside its band, at most ``height`` of them.
2. The top nodes of the bands form a smaller trie of their own, whose totals come the same way.
3. A completed top sends its total to the ``height`` nodes above it, in the band before.

So a trie of depth d takes log(d) / log(``height``) rounds, and no row grows into more than
``height``.  Values are added up before they are dealt out, since all nodes share the root.

A null role or text counts as empty, a null turn number comes first, and rows with the same
number are ordered by the hash of their content.  Rows without a conversation id are left out.
Without conversations there are no nodes, not even the root.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.arrays import batch
from larder.sinks import run_folder, write_and_reload

NODE = ["k1", "k2"]
SUMS = ["saved", "leaves"]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """The nodes that each conversation passes, the root included: conv, depth, k1, k2, n_chars, last."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    spoken = turns.where("conv_id is not null").select(
        F.col("conv_id").alias("conv"), F.lit(1).alias("spoken"), "turn", F.xxhash64(role, text).alias("h1"),
        F.xxhash64(F.lit(1), role, text).alias("h2"), F.length(text).alias("n_chars"))
    ids = (turns if conversations is None else conversations).select(F.col("conv_id").alias("conv")).where("conv is not null")
    empty = ids.distinct().select("conv", F.lit(0).alias("spoken"), *[F.lit(None).alias(c) for c in ("turn", "h1", "h2")],
                                  F.lit(0).alias("n_chars"))
    by_turn = Window.partitionBy("conv").orderBy("spoken", F.asc_nulls_first("turn"), "h1", "h2")
    numbered = spoken.unionByName(empty).withColumn("depth", F.row_number().over(by_turn) - 1)
    step = [F.when(F.col("spoken") == 1, F.xxhash64("depth", h)).otherwise(0) for h in ("h1", "h2")]
    return numbered.select("conv", "depth", *[F.bit_xor(s).over(by_turn).alias(k) for s, k in zip(step, NODE, strict=True)],
                           "n_chars", F.lead("depth").over(by_turn).isNull().alias("last"))


def _nodes(paths: DataFrame, height: int) -> DataFrame:
    """One row per node, with the keys of the ``height`` nodes above it, nearest last."""
    near = Window.partitionBy("conv").orderBy("depth").rowsBetween(-height, -1)
    return paths.withColumn("above", F.collect_list(F.struct(*NODE)).over(near)).groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.count_if("last").alias("n_ends"), F.first("n_chars").alias("n_chars"), F.first("above").alias("above"))


def _sent(rows: DataFrame, receivers: F.Column) -> DataFrame:
    return rows.select(F.explode(receivers).alias("to"), *SUMS).select("to.*", *SUMS)


def _added(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in SUMS])


def _subtree_sums(paths: DataFrame, nodes: DataFrame, deepest: int, height: int, folder: str) -> DataFrame:
    """Sums over each node and all nodes below it; ``nodes`` holds their own values."""
    row = F.col("depth") % height
    inside = F.slice("above", F.size("above") - row + 1, row)
    sums = _added(_sent(nodes, F.concat(F.array(F.struct(*NODE)), inside)))
    if deepest < height:
        return sums
    sums = write_and_reload(sums, f"{folder}/band-{deepest}")
    tops = paths.where(row == 0).withColumn("depth", F.floor(F.col("depth") / height))
    top_nodes = _nodes(tops, height).join(sums, NODE)
    done = write_and_reload(_subtree_sums(tops, top_nodes, deepest // height, height, folder), f"{folder}/tops-{deepest}")
    below = nodes.where((row == 0) & (F.col("depth") > 0)).drop(*SUMS).join(done, NODE)
    return _added(sums.unionByName(_sent(below, F.col("above"))))


def _joined_digests(members: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of its members' ids in order, joined by commas.

    A node may hold most conversations, so ids are first joined into pieces, each inside one sorted
    range, and the pieces then pass through the digest one after another.
    """
    def pieces(batches):
        schema = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("start", pa.int64()), ("ids", pa.string())])
        for rows in batches:
            keys = [rows[k].to_numpy() for k in NODE]
            cuts = [0, *(np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])) + 1), len(rows)]
            ids = rows["conv"].to_pylist()
            if ids:
                yield batch(schema, keys[0][cuts[:-1]], keys[1][cuts[:-1]], [ids[a] for a in cuts[:-1]],
                            [",".join(map(str, ids[a:b])) for a, b in zip(cuts, cuts[1:], strict=False)])

    def digests(batches):
        schema = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("sha", pa.string())])
        node, digest = None, None
        for rows in batches:
            done = []
            for k1, k2, ids in zip(*[rows[c].to_pylist() for c in (*NODE, "ids")], strict=True):
                if (k1, k2) == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (k1, k2), hashlib.sha256(ids.encode())
            if done:
                yield batch(schema, *zip(*done, strict=True))
        if node:
            yield batch(schema, *[[x] for x in (*node, digest.hexdigest())])

    return members.repartitionByRange(*NODE, "conv").sortWithinPartitions(*NODE, "conv") \
        .mapInArrow(pieces, "k1 bigint, k2 bigint, start bigint, ids string") \
        .repartition(*NODE).sortWithinPartitions(*NODE, "start").mapInArrow(digests, "k1 bigint, k2 bigint, sha string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 16) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id as whole number, turn, role, text).

    ``conversations`` (conv_id) adds those without turns.  A node is known by the smallest
    conversation that passes it and its depth.  ``saved_tokens`` counts the characters that
    conversations below the node needn't repeat; ``ends_sha256`` names those that end at it.
    """
    folder = run_folder(turns.sparkSession, "prefix-trie")
    paths = write_and_reload(_paths(turns, conversations), f"{folder}/paths")
    own = _nodes(paths, height).withColumn("saved", (F.col("n_convs") - 1) * F.col("n_chars")) \
        .withColumn("leaves", (F.col("n_ends") == F.col("n_convs")).cast("long"))
    nodes = write_and_reload(own, f"{folder}/nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(paths, nodes, deepest, height, folder)
    ends = _joined_digests(paths.where("last").select(*NODE, "conv"))
    up = F.element_at("above", -1)
    child = nodes.where("depth > 0").select("*", up["k1"].alias("p1"), up["k2"].alias("p2"))
    children = child.groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    parent = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv").alias("parent"))
    parents = child.join(parent, ["p1", "p2"]).select(*NODE, "parent")
    return nodes.drop(*SUMS).join(sums, NODE).join(children, NODE, "left").join(parents, NODE, "left").join(ends, NODE, "left") \
        .select(F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
                F.col("parent").alias("parent_conv_id"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                F.coalesce("sha", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
