"""A manifest of a dataset as Merkle trees: one root vouches for every record.

Records are ranked within their tree, and the digits of a rank say where a record
hangs. Grouping away one digit after the other nests each run of siblings in its
parent, up to blocks of bounded size, of which each is a row. The roots of blocks
are the leaves of the next, much smaller table of blocks, and so on up to the
root. On the way down, each block hands its records the siblings that prove them
by taking its nested rows apart; only the few rows of the blocks above are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.joins import broadcast_if_small
from meterline.workspace import stored

#: Siblings under a parent, as a power of two, and levels of a tree in a block: 4,096 leaves.
FANOUT_BITS = 3
BLOCK_LEVELS = 4


def digest(parts: Column) -> Column:
    """The lowercase hex SHA-256 of an array of texts put one after the other."""
    return F.sha2(F.array_join(parts, ""), 256)


def record_digest(*values: Column) -> Column:
    """A record's leaf: each value as its number of UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return digest(F.array(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts)))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings on its ``path``."""
    return F.reduce(path, leaf, lambda own, step: digest(F.array(step["left"], own, step["right"])))


def siblings_digest(path: Column) -> Column:
    """One digest for all siblings on a ``path``, level by level and from left to right."""
    return digest(F.transform(path, lambda step: F.concat(step["left"], step["right"])))


def manifest(records: DataFrame, leaf: str, tree: str, order: str) -> DataFrame:
    """``records`` with their tree's ``subroot``, the ``root`` over all trees, and the ``path`` that proves them.

    ``leaf`` names the column with a record's digest, ``tree`` the column whose
    values each have a tree (null has one too), and ``order`` the column by which
    records ascend in it, nulls first and ties by digest. Trees ascend by their
    value, null first. ``fold`` turns a leaf and its path into the root. All columns
    of ``records`` are carried through the trees, so leave long texts out; columns
    called ``subroot``, ``root`` or ``path`` are replaced.
    """
    carried = [name for name in records.columns if name not in ("subroot", "root", "path")]
    rows = records.select(
        records[tree].alias("tree"), records[order].alias("order"), records[leaf].alias("hash"), F.struct(*(records[name] for name in carried)).alias("row")
    )
    levels = _climb(_ranked(rows))

    tops = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("order"), "node.hash", F.struct("tree").alias("row"))
    top_levels = _climb(_ranked(tops))
    root = top_levels[-1].select("tree", "block", F.col("node.hash").alias("root"), _no_steps())
    trees = _descend(top_levels, root, ["root"])

    subroots = trees.select("row.tree", F.lit(0).cast("long").alias("block"), "root", F.col("hash").alias("subroot"), "path")
    return _descend(levels, subroots, ["root", "subroot"]).select(*(F.col("row")[name].alias(name) for name in carried), "subroot", "root", "path")


def _no_steps() -> Column:
    return F.array().cast("array<struct<left: string, right: string>>").alias("path")


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` as nodes: their ``rank`` in their tree, from 0, and the ``total`` of the tree.

    Rows are sorted over all tasks at once. Only the numbers of rows that each
    task has of each tree are added up.
    """
    by = ["tree", "order", "hash"]
    placed = stored(
        rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id()), "manifest_records"
    ).withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    offsets = parts.select(
        F.col("tree").alias("of_tree"),
        F.col("part").alias("of_part"),
        (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("offset"),
        F.sum("rows").over(tree).alias("total"),
    )
    same = F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("part") == F.col("of_part"))
    return placed.join(broadcast_if_small(offsets), same).select(
        "tree", "total", (F.col("place") + F.col("offset")).alias("rank"), F.struct("hash", "row").alias("node")
    )


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks, from the leaves up to where each tree is a single block."""
    levels = []
    while True:
        blocks = stored(_nested(nodes), "manifest_blocks")
        levels.append(blocks)
        if blocks.where(F.col("block") > 0).isEmpty():
            return levels
        count = F.shiftright(F.col("total") - 1, FANOUT_BITS * BLOCK_LEVELS) + 1
        roots = F.struct("node.hash", F.struct("block").alias("row"))
        nodes = blocks.select("tree", count.alias("total"), F.col("block").alias("rank"), roots.alias("node"))


def _nested(nodes: DataFrame) -> DataFrame:
    """A row per block, whose ``node`` holds all nodes below it.

    A level that has only one node in the whole tree is the root already, and
    adds no digest.
    """
    digits = [f"digit{level}" for level in range(BLOCK_LEVELS)]
    split = {digit: F.shiftright("rank", FANOUT_BITS * level).bitwiseAND(2**FANOUT_BITS - 1) for level, digit in enumerate(digits)}
    rows = nodes.withColumns({"block": F.shiftright("rank", FANOUT_BITS * BLOCK_LEVELS), **split}).repartition("tree", "block")
    for level, digit in enumerate(digits):
        runs = rows.groupBy("tree", "total", "block", *digits[level + 1 :]).agg(
            F.array_sort(F.collect_list(F.struct(digit, "node")), lambda a, b: (a[digit] - b[digit]).cast("int")).alias("run")
        )
        children = runs.withColumn("children", F.transform("run", lambda child: child["node"])).drop("run")
        hashes = F.transform("children", lambda child: child["hash"])
        own = F.when(_branches(level), digest(hashes)).otherwise(hashes[0])
        rows = children.withColumn("node", F.struct(own.alias("hash"), "children")).drop("children")
    return rows


def _branches(level: int) -> Column:
    """Whether a tree still has several nodes at a level of its blocks."""
    return F.col("total") > 2 ** (FANOUT_BITS * level)


def _descend(levels: list[DataFrame], above: DataFrame, carry: list[str]) -> DataFrame:
    """The leaves of the lowest blocks, with their path; ``above`` has the path of each block of the highest ones."""
    for blocks in reversed(levels):
        upper = above.select(F.col("tree").alias("of_tree"), F.col("block").alias("of_block"), *carry, "path")
        same = F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("of_block"))
        rows = blocks.join(broadcast_if_small(upper), same).select("tree", "total", *carry, "path", "node")
        for level in reversed(range(BLOCK_LEVELS)):
            rows = rows.withColumn("hashes", F.transform("node.children", lambda child: child["hash"]))
            left = lambda i: F.array_join(F.slice("hashes", F.lit(1), i), "")
            right = lambda i: F.array_join(F.slice("hashes", i + 2, F.lit(2**FANOUT_BITS)), "")
            children = F.transform("node.children", lambda child, i: F.struct(child.alias("node"), left(i).alias("left"), right(i).alias("right")))
            below = rows.select("tree", "total", *carry, "path", F.explode(children).alias("child"))
            step = F.array(F.struct("child.left", "child.right"))
            path = F.when(_branches(level), F.concat(step, F.col("path"))).otherwise(F.col("path"))
            rows = below.select("tree", "total", *carry, path.alias("path"), "child.node")
        rows = rows.select("tree", *carry, "path", "node.hash", "node.row")
        above = rows if blocks is levels[0] else rows.withColumn("block", F.col("row.block"))
    return above
