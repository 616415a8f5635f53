"""A hash tree over the rows of a table, so that any row can be checked on its own.

Rows are the leaves of one tree for each group, and the groups' roots are the
leaves of a last tree, whose root stands for the whole table. Whoever holds
that root can check a single row with the few digests beside its way up,
without the rest of the table.

Levels are built by conditional aggregation: the children of a node become
columns, one for each slot. Concatenated, the columns hash to the node; all
columns but a child's own are its siblings. One shuffle joins the nodes of
several levels. Only digests are moved, never the rows' contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.session import stored

LEVELS_PER_PASS = 4


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of text parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*columns: Column) -> Column:
    """The digest of a row: every value with its length in bytes, so no two rows read alike; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to, given the siblings left and right of each node on its way."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def siblings(path: Column) -> Column:
    """All sibling digests on the way up, as one text."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with their place (from 0) within their tree in ``order``, and the tree's size.

    Nodes are sorted across the cluster and counted by partition and tree, so
    a tree that holds most rows is spread over many tasks.
    """
    keys = [F.col(c).asc_nulls_first() for c in ["tree", *order]]
    ranged = stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("part", F.spark_partition_id()).withColumn("number", F.monotonically_increasing_id()),
                    "leaves")
    tree = Window.partitionBy("tree")
    counts = ranged.groupBy("part", "tree").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "part", F.col("tree").alias("of"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return ranged.join(counts, (ranged["part"] == counts["part"]) & ranged["tree"].eqNullSafe(counts["of"])).select(
        *nodes.columns, (F.col("number") + F.col("shift")).alias("place"), "size")


def _joined(nodes: DataFrame, fanout: int, done: int) -> DataFrame:
    """Nodes of one level joined over several levels: one row for each subtree, with all nodes in columns.

    ``c0_0``, ``c0_1`` … are the nodes given, ``c1_0`` … their parents. Trees
    that end sooner pass their root on.
    """
    width = fanout ** LEVELS_PER_PASS
    rows = nodes.groupBy("tree", F.floor(F.col("place") / width).cast("bigint").alias("place")).agg(
        F.first("size").alias("size"),
        *[F.first(F.when(F.col("place") % width == slot, F.struct("node", "row")), ignorenulls=True).alias(f"s{slot}")
          for slot in range(width)])
    level = rows.select("tree", "place", "size", *[F.col(f"s{i}.node").alias(f"c0_{i}") for i in range(width)],
                        F.array(*[f"s{i}.row" for i in range(width)]).alias("rows"))
    for step in range(1, LEVELS_PER_PASS + 1):
        grows = F.col("size") > F.lit(fanout ** (done + step - 1))
        level = level.select("*", *[
            F.when(grows, digest(F.col(f"c{step - 1}_{i * fanout}"),
                                 *[F.coalesce(f"c{step - 1}_{j}", F.lit("")) for j in
                                   range(i * fanout + 1, (i + 1) * fanout)]))
            .otherwise(F.col(f"c{step - 1}_{i}")).alias(f"c{step}_{i}") for i in range(width // fanout ** step)])
    return level


def _beside(slot: int, fanout: int, done: int) -> Column:
    """The siblings of the node in ``slot`` and of its parents, level by level."""
    steps = []
    for step in range(LEVELS_PER_PASS):
        own = slot // fanout ** step
        first = own - own % fanout
        left = [F.coalesce(f"c{step}_{i}", F.lit("")) for i in range(first, own)]
        right = [F.coalesce(f"c{step}_{i}", F.lit("")) for i in range(own + 1, first + fanout)]
        steps.append(F.when(F.col("size") > F.lit(fanout ** (done + step)), F.struct(
            F.concat(F.lit(""), *left).alias("left"), F.concat(F.lit(""), *right).alias("right"))))
    return F.array_compact(F.array(*steps))


def _grow(nodes: DataFrame, order: list[str], fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees of ``nodes`` (tree, node, row and the columns of ``order``).

    Returns the stored levels, from the leaves up, and (tree, node) of the roots.
    """
    placed = _placed(nodes, order)
    passes, done = [], 0
    while True:
        passes.append(stored(_joined(placed, fanout, done), "subtrees"))
        done += LEVELS_PER_PASS
        top = F.col(f"c{LEVELS_PER_PASS}_0")
        if passes[-1].agg(F.max("place")).first()[0] in (0, None):
            return passes, passes[-1].select("tree", top.alias("node"))
        placed = passes[-1].select("tree", "place", "size", top.alias("node"),
                                   F.lit(None).cast("int").alias("row"))


def _descend(passes: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """(row, node, above, path) of every leaf: ``above`` and the path's end come from its tree's row in ``roots``."""
    width = fanout ** LEVELS_PER_PASS
    known = roots.withColumn("place", F.lit(0).cast("bigint"))
    for level in reversed(range(len(passes))):
        children = F.array(*[
            F.when(F.col(f"c0_{i}").isNotNull(), F.struct(
                (F.col("place") * width + i).alias("place"), F.col(f"c0_{i}").alias("node"),
                F.col("rows")[i].alias("row"), _beside(i, fanout, level * LEVELS_PER_PASS).alias("beside")))
            for i in range(width)])
        parents = known.select(F.col("tree").alias("of"), F.col("place").alias("at"), "above", "path")
        subtrees = passes[level]
        known = subtrees.join(
            parents, subtrees["tree"].eqNullSafe(parents["of"]) & (subtrees["place"] == parents["at"])).select(
            "tree", "above", "path", F.explode(F.array_compact(children)).alias("child")).select(
            "tree", "child.place", "child.node", "child.row", "above", F.concat("child.beside", "path").alias("path"))
    return known


def build_manifest(leaves: DataFrame, group: str, order: list[str], leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """Every row with its group's root, the table's root and the siblings on its way there.

    ``leaves`` has a text column ``leaf`` with each row's digest. A group's
    leaves ascend by ``order``, then by digest; every ``fanout`` consecutive
    nodes have a parent, until one is left. The groups' roots, ordered by group
    (null first, text by bytes), have a tree of their own. Columns added:
    subroot, root, and path, an array of (left, right) digests from the leaf up.

    Rows equal in ``order`` and digest may swap places, which changes nothing
    but their siblings. A single leaf is its own root. An empty table gives an
    empty result. Columns named like the added ones are replaced.
    """
    added = ("subroot", "root", "path")
    kept = [F.col(f"`{c}`") for c in leaves.columns if c not in added]
    nodes = leaves.select(F.col(group).alias("tree"), F.col(leaf).alias("node"), F.struct(*kept).alias("row"),
                          *[F.col(c).alias(f"by{i}") for i, c in enumerate(order)])
    passes, subroots = _grow(nodes, [*[f"by{i}" for i in range(len(order))], "node"], fanout)
    upper, roots = _grow(subroots.select(F.lit(0).alias("tree"), "node", F.struct("tree").alias("row"),
                                         F.col("tree").alias("by")), ["by"], fanout)
    none = F.array().cast("array<struct<left: string, right: string>>")
    groups = _descend(upper, roots.select("tree", F.struct(F.col("node").alias("root")).alias("above"),
                                          none.alias("path")), fanout)
    found = _descend(passes, groups.select(
        "row.tree", F.struct(F.col("node").alias("subroot"), "above.root").alias("above"), "path"), fanout)
    return found.select("row.*", "above.subroot", "above.root", "path")
