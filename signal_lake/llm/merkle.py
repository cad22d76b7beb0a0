"""A Merkle tree over a table: one hash for all of it, one for each group, and a proof for every row.

Groups are trees of their own, and their roots are the leaves of the tree above
them. Within a group, ``FAN`` consecutive nodes are hashed into their parent.
Spark works on aligned blocks of ``BLOCK`` nodes: a block keeps each of its
levels as one string of concatenated hashes, so a parent is the hash of a
substring of fixed width, and a node's siblings are the substrings on both
sides of it. The roots of the blocks are the nodes of the next pass, which is
the same again, until every group has one node.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signal_lake.llm.places import number_rows
from signal_lake.llm.storage import stored

FAN, DEPTH, WIDTH = 16, 3, 64
BLOCK = FAN**DEPTH
PATH = "array<struct<before:binary,after:binary>>"


def field(value: str | Column) -> Column:
    """A value as it enters a leaf: its length in bytes, a colon and its text; ``-`` for NULL."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: str | Column) -> Column:
    """The hash of a row's values, in lowercase hex."""
    return F.sha2(F.concat(*map(field, values)), 256)


def parents(level: Column) -> Column:
    """The level above: a hash for each run of ``FAN`` nodes, the last run possibly shorter."""
    run = FAN * WIDTH
    starts = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)), "").cast("binary")


def level_strings(nodes: DataFrame) -> DataFrame:
    """One row for each aligned block: its members in order and its levels, the lowest first.

    The last level is the block's root. All blocks of a larger group climb
    ``DEPTH`` levels; a group of one block climbs until one node remains.
    """
    members = F.array_sort(F.collect_list(F.struct("place", "node", "member")))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(members.alias("members"), F.first("nodes").alias("nodes"))
    height = F.lit(DEPTH)
    for levels in reversed(range(DEPTH)):
        height = F.when(F.col("nodes") <= FAN**levels, levels).otherwise(height)
    lowest = F.array_join("members.node", "").cast("binary")
    climbed = F.aggregate(
        F.sequence(F.lit(0), height), F.array().cast("array<binary>"),
        lambda levels, i: F.concat(levels, F.array(F.when(i == 0, lowest).otherwise(parents(F.element_at(levels, -1))))),
    )
    return blocks.select("tree", "block", "nodes", "members.member", climbed.alias("levels"))


def siblings(levels: Column, index: Column) -> Column:
    """For each level below the root, the hashes on both sides of the node's ancestor in its run."""

    def flanks(level: Column) -> Column:
        place = F.floor(index / F.pow(F.lit(FAN), level)).cast("int")
        start = place - place % FAN
        nodes = F.get(levels, level)
        before = F.substring(nodes, start * WIDTH + 1, (place - start) * WIDTH)
        after = F.substring(nodes, (place + 1) * WIDTH + 1, (start + FAN - 1 - place) * WIDTH)
        return F.struct(before.alias("before"), after.alias("after"))

    inner = F.slice(F.sequence(F.lit(0), F.size(levels)), 1, F.size(levels) - 1)
    return F.transform(inner, flanks)


def climb(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every member of (tree, place, nodes, node, member).

    ``above`` gets one row (tree, node) for each tree and returns it with the
    same three columns as seen from the tree's root.
    """
    blocks = stored(level_strings(nodes), "merkle-blocks")
    roots = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"), F.element_at("levels", -1).cast("string").alias("node"))
    if blocks.where("block > 0").isEmpty():
        tops = above(roots.select("tree", "node")).withColumn("member", F.lit(0).cast("long"))
    else:
        tops = climb(roots.withColumn("member", F.col("place")), above)
    tops = tops.select(F.col("tree").alias("__tree"), F.col("member").alias("__block"), "subroot", "root", "path")
    joined = blocks.join(tops, F.col("tree").eqNullSafe(F.col("__tree")) & (F.col("block") == F.col("__block")))
    # Paths are made before the rows part, so that no row carries its block's levels.
    placed = F.transform("member", lambda m, i: F.struct(m.alias("member"), siblings(F.col("levels"), i).alias("path")))
    rows = joined.select("tree", "subroot", "root", F.col("path").alias("upper"), F.explode(placed).alias("row"))
    return rows.select("tree", "row.member", "subroot", "root", F.concat("row.path", "upper").alias("path"))


def join_trees(roots: DataFrame) -> DataFrame:
    """The tree over the groups' roots, in the order of the groups' names."""
    named = number_rows(roots, [], ["tree"], size="nodes")
    nodes = named.select(F.lit(0).alias("tree"), "place", "nodes", "node", F.struct("tree", "node").alias("member"))
    top = lambda root: root.select("tree", F.col("node").alias("subroot"), F.col("node").alias("root"), F.array().cast(PATH).alias("path"))
    return climb(nodes, top).select("member.tree", F.col("member.node").alias("subroot"), "root", "path")


def prove(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add each row's group root, the table's root and the siblings on its way there.

    ``leaf`` holds each row's hash in lowercase hex. A group's leaves ascend
    by ``order``, then by hash; groups ascend by name, a NULL one first.
    ``subroot`` and ``root`` are hashes, ``path`` the siblings at each level
    from the leaf up, on its left and on its right. Equal rows are leaves of
    their own. Other columns are kept, except those with the three added
    names. An empty table stays empty. Keep texts out of ``leaves``: its rows
    are sorted and collected in blocks of 4,096.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = leaves.select(F.col(group).cast("string").alias("tree"), F.col(order).alias("by"), F.col(leaf).alias("node"), F.struct(*kept).alias("member"))
    nodes = number_rows(stored(rows, "merkle-leaves"), ["tree"], ["by", "node"], size="nodes").drop("by")
    return climb(nodes, join_trees).select("member.*", "subroot", "root", "path")


def proof(path: str | Column) -> Column:
    """All siblings from the leaf to the root as one text."""
    joined = F.transform(path, lambda level: F.concat(level["before"], level["after"]).cast("string"))
    return F.array_join(joined, "")


def fold(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf gives with its siblings; it differs from the table's root if the row was changed."""
    up = lambda node, level: F.sha2(F.concat(level["before"], node.cast("binary"), level["after"]), 256)
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, up)
