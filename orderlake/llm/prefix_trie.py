"""Prefix tree of conversations: which openings are shared, and what sharing them would save.

Equal conversations are first reduced to one row: its path (a digest per turn), how many there
are, and a hash of their ids. The tree is then built as a burst trie. Conversations that start
alike lie in one container; a container with too many of them bursts into one container for
each next turn, and its prefix becomes a head of the trie. What remains fits a task's memory, is
sorted and swept into nodes there. The few heads get their figures from the containers below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.materialize import materialize
from orderlake.operators.sizing import broadcast_if_small

DIGEST = 32  # characters of a turn's digest in a path
MAX_CONTAINER = 4096  # different conversations
IDS_AT_ONCE = 12  # bits of conversation ids joined in one text before they are hashed
NO_IDS = hashlib.sha256(b"").hexdigest()
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                "ends_sha256"]
SWEPT = "top string, " + ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'bigint'}" for c in NODE_COLUMNS)


def _prefix(path: Column, turns: Column | int) -> Column:
    return F.substring(path, F.lit(1), F.lit(DIGEST) * turns)


def _turns(path: Column | str) -> Column:
    return (F.length(path) / DIGEST).cast("int")


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path and sizes (UTF-8 bytes of each turn's text).

    Only digests and sizes are shuffled, not texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    whole = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("turn")).alias("turns"))
    return whole.select(F.col("conv_id").cast("bigint").alias("conv_id"),
                        F.array_join("turns.digest", "").alias("path"), F.col("turns.size").alias("sizes"))


def _hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per path: the hash of its ids, fed in order, so no list of ids is held."""
    path, sha = None, None
    for batch in batches:
        out = []
        for key, ids in zip(batch["path"], batch["ids"]):
            if key == path:
                sha.update(b",")
            else:
                if sha is not None:
                    out.append((path, sha.hexdigest()))
                path, sha = key, hashlib.sha256()
            sha.update(ids.encode())
        yield pd.DataFrame(out, columns=["path", "ends_sha256"])
    if sha is not None:
        yield pd.DataFrame([(path, sha.hexdigest())], columns=["path", "ends_sha256"])


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Equal conversations as one row: path, sizes, conv_id (the smallest), n and ends_sha256."""
    part = F.shiftright("conv_id", IDS_AT_ONCE)
    parts = materialize(paths.groupBy("path", part.alias("part")).agg(
        F.any_value("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")), "id-parts")
    hashed = parts.select("path", "part", "ids").repartition("path").sortWithinPartitions("path", "part").drop(
        "part").mapInPandas(_hash_ids, "path string, ends_sha256 string")
    grouped = parts.groupBy("path").agg(F.any_value("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"),
                                        F.sum("n").alias("n"))
    return grouped.join(hashed, "path")


def assign_containers(rows: DataFrame, max_container: int) -> DataFrame:
    """Add ``depth``, the turns of the prefix whose container holds the row.

    All start in containers of their first turn. A conversation that ends before ``depth`` is
    the one that ends at a head. Every round stores the rows and bursts all full containers.
    """
    held = materialize(rows.withColumn("depth", F.lit(1)), "containers")
    while True:
        inside = F.length("path") >= DIGEST * F.col("depth")
        full = held.where(inside).groupBy(_prefix(F.col("path"), F.col("depth")).alias("top")).agg(
            F.count("*").alias("rows")).where(F.col("rows") > max_container).select("top")
        full = materialize(full, "full")
        if full.isEmpty():
            return held
        burst = held.join(broadcast_if_small(full.withColumn("full", F.lit(1))),
                          inside & (_prefix(F.col("path"), F.col("depth")) == F.col("top")), "left")
        held = materialize(burst.withColumn("depth", F.col("depth") + F.coalesce("full", F.lit(0))).drop("top", "full"),
                           "containers")


def sweep(top: str, rows: list[tuple]) -> Iterator[tuple]:
    """Nodes of one container, whose rows (path, sizes, conv_id, n, ends) are sorted by path.

    ``last`` holds the open nodes from the container's own prefix down to the current row. A
    node is complete once a path leaves it, and is then added to its parent.
    """
    first = len(top) // DIGEST
    nodes: list[list] = []  # conv_id, depth, parent's place, n_convs, n_children, n_leaves, saved, ends
    last: list[int] = []
    before, known = "", []

    def close(depth: int) -> None:
        while len(last) > depth:
            place = last.pop()
            node = nodes[place]
            node[5] = node[5] or 1
            node[6] += (node[3] - 1) * known[node[1] - 1]
            if last:
                parent = nodes[last[-1]]
                parent[0] = min(parent[0], node[0])
                parent[3] += node[3]
                parent[4] += 1
                parent[5] += node[5]
                parent[6] += node[6]

    for path, sizes, conv_id, n, ends in rows:
        turns = len(path) // DIGEST
        common = first - 1
        while common < min(turns, len(before) // DIGEST) and \
                path.startswith(before[common * DIGEST:(common + 1) * DIGEST], common * DIGEST):
            common += 1
        close(common - first + 1)
        for depth in range(common + 1, turns + 1):
            nodes.append([conv_id, depth, last[-1] if last else None, 0, 0, 0, 0, NO_IDS])
            last.append(len(nodes) - 1)
        end = nodes[last[-1]]
        end[3], end[7] = n, ends
        before, known = path, sizes
    close(0)
    for conv_id, depth, parent, *figures in nodes:
        yield (top if parent is None else None, conv_id, depth, None if parent is None else nodes[parent][0], *figures)


def _sweeper(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    nodes = (node for top, part in groupby(rows, itemgetter(0)) for node in sweep(top, [row[1:] for row in part]))
    while some := list(islice(nodes, 10_000)):
        table = pd.DataFrame(some, columns=["top", *NODE_COLUMNS])
        yield table.astype({"parent_conv_id": "Int64"})


def _heads(held: DataFrame, tops: DataFrame) -> DataFrame:
    """Nodes of the trie's heads, with ``top``, their prefix. The root is one of them.

    A container adds to each prefix of its own, and so does a head, once its own count is known.
    """
    above = F.explode(F.transform(F.sequence(F.lit(0), F.col("depth") - 1), lambda d: _prefix(F.col("top"), d)))
    below = tops.select(above.alias("head"), "top", "conv_id", "n_convs", "n_leaves", "saved_tokens")
    ended = held.where(F.length("path") < DIGEST * F.col("depth")).select(
        F.col("path").alias("top"), "conv_id", F.col("n").alias("n_convs"), "ends_sha256")
    ended_above = F.explode(F.transform(F.sequence(F.lit(0), _turns("top")), lambda d: _prefix(F.col("top"), d)))
    figures = below.unionByName(ended.select(ended_above.alias("head"), "conv_id", "n_convs"), allowMissingColumns=True)
    sums = materialize(figures.groupBy("head").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("below")), "heads")

    # Children of a head are containers and other heads, one turn longer.
    longer = tops.select("top").unionByName(sums.where("head != ''").select(F.col("head").alias("top")))
    children = longer.groupBy(F.expr(f"left(top, length(top) - {DIGEST})").alias("head")).agg(
        F.count("*").alias("n_children"))

    depth = _turns("head")
    size = held.where("depth > 1").select(F.explode(F.sequence(F.lit(1), F.col("depth") - 1)).alias("d"), "path", "sizes") \
        .groupBy(_prefix(F.col("path"), F.col("d")).alias("head")).agg(
        F.any_value(F.get("sizes", F.col("d") - 1)).alias("size"))
    own = sums.join(size, "head", "left").select(
        "head", ((F.col("n_convs") - 1) * F.coalesce("size", F.lit(0))).alias("own"))
    saved = own.select(F.explode(F.transform(F.sequence(F.lit(0), depth), lambda d: _prefix(F.col("head"), d)))
                       .alias("head"), "own").groupBy("head").agg(F.sum("own").alias("own"))
    parents = sums.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("head") != "", F.expr(f"left(head, length(head) - {DIGEST})"))
    ends = ended.select(F.col("top").alias("head"), "ends_sha256")
    return (sums.join(saved, "head").join(children, "head", "left").join(ends, "head", "left")
            .withColumn("parent", parent).join(parents, "parent", "left")
            .select(F.col("head").alias("top"), "conv_id", depth.cast("bigint").alias("depth"), "parent_conv_id",
                    "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("below") + F.col("own")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, max_container: int = MAX_CONTAINER) -> DataFrame:
    """The tree of all openings of conversations: a node per different sequence of first turns.

    ``turns`` has conv_id, turn, role and text; ``ids`` may name more conversations, for those
    without turns. Per node, from the root without turns: conv_id (its smallest conversation),
    depth, parent_conv_id (null at the root), n_convs, n_children, n_leaves (nodes without
    children from here down), saved_tokens (over its subtree, the bytes of each last text times
    the conversations that repeat it) and ends_sha256 (SHA-256 of the sorted ids of the
    conversations that end here, joined by commas).

    Turns are ordered by number, nulls first, equal numbers by the digest of their content, and
    repeated rows are turns of their own. A null role or text is empty. Rows without conv_id
    belong to no conversation. Without conversations there are no nodes. A conversation is held
    as one row of 36 bytes a turn.
    """
    held = assign_containers(distinct_paths(conversation_paths(turns, ids)), max_container)
    inside = held.where(F.length("path") >= DIGEST * F.col("depth"))
    sorted_rows = inside.select(_prefix(F.col("path"), F.col("depth")).alias("top"), "path", "sizes", "conv_id", "n",
                                "ends_sha256").repartition("top").sortWithinPartitions("top", "path")
    nodes = materialize(sorted_rows.mapInPandas(_sweeper, SWEPT), "nodes")
    tops = nodes.where(F.col("top").isNotNull())
    heads = materialize(_heads(held, tops), "head-nodes")
    parents = heads.select(F.col("top").alias("parent"), F.col("conv_id").alias("head_conv_id"))
    joined = tops.withColumn("parent", F.expr(f"left(top, length(top) - {DIGEST})")).join(
        broadcast_if_small(parents), "parent").withColumn("parent_conv_id", F.col("head_conv_id"))
    return (nodes.where(F.col("top").isNull()).select(*NODE_COLUMNS)
            .unionByName(joined.select(*NODE_COLUMNS)).unionByName(heads.select(*NODE_COLUMNS)))
