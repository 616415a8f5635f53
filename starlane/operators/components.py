"""Connected components of records linked in pairs or through shared keys.

Links are rewired in alternating steps until every record points straight at
the smallest record of its component. A large-star step links the larger
neighbours of each record to its smallest neighbour, a small-star step does
the same with the smaller ones. Paths shrink by a constant factor each time,
so the number of rounds grows with the logarithm of the longest chain, and no
pair of records is formed that the links did not already imply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.session import stored


def _rekeyed(column: str) -> Column:
    """The column's own value, without the partitioning that an aggregation left on it.

    A join then shuffles both sides anew, which lets adaptive execution split
    a key that holds a large share of the rows.
    """
    return F.element_at(F.array(column), 1)


def _with_smallest(links: DataFrame) -> DataFrame:
    """(a, b, m): every link with the smallest record among ``a`` and all its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(smallest.select(_rekeyed("a").alias("a"), "m"), "a") \
        .select("a", "b", F.least("a", "m").alias("m"))


def _are_stars(both: DataFrame) -> bool:
    """Whether every record is either the smallest of its neighbourhood or has one neighbour, a smaller one."""
    tangled = (both.where("a != b").groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.min("b").alias("b"))
               .where("n > 1 and b < a"))
    return tangled.agg(F.count(F.lit(1))).first()[0] == 0


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) for every record in ``links``, a table of pairs (a, b).

    The component is the smallest record that links lead to. Pairs may repeat,
    point either way or join a record to itself; pairs with a null are ignored.
    """
    current = stored(links.where("a is not null and b is not null")
                     .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if _are_stars(both):
            return both.groupBy("a").agg(F.min("b").alias("b")).select(
                F.col("a").alias("node"), F.least("a", "b").alias("component"))
        large = (_with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(current.where("a = b")).distinct())
        small = _with_smallest(large)
        current = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                         .unionByName(small.select("a", F.col("m").alias("b"))).distinct(), "links")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node``; ``edges`` has (``node``, ``key``) and
    links all nodes sharing a key. Returns (node, component).
    """
    members = edges.select(F.col(key).alias("k"), F.col(node).alias("a"))
    first = members.groupBy("k").agg(F.min("a").alias("b"))
    links = members.join(first.select(_rekeyed("k").alias("k"), "b"), "k").select("a", "b")
    found = linked_components(links)
    return (nodes.select(F.col(node).alias("node")).distinct().join(found, "node", "left")
            .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component")))


def airport_code_components(airports: DataFrame) -> DataFrame:
    """Airfields that share a GPS, IATA or local code, grouped transitively.

    Returns one row per airfield: ident, component (smallest ident in its
    component, byte order) and size (airfields in the component).
    """
    idents = airports.select("ident")
    edges = None
    for tag, column in (("g", "gps_code"), ("i", "iata_code"), ("l", "local_code")):
        part = airports.where(F.col(column).isNotNull()).select(
            "ident", F.struct(F.lit(tag).alias("t"), F.col(column).alias("v")).alias("key"))
        edges = part if edges is None else edges.unionByName(part)
    comps = connected_components(idents, edges, node="ident", key="key")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes.select(_rekeyed("component").alias("component"), "size"), "component") \
        .select("ident", "component", "size")
