"""Components of similar items among candidates that share index tokens.

Comparing all items under a common token costs the square of its group. Here
each item is first compared with a few items drawn from each of its tokens,
which joins most of a large group of near copies in a step or two. Only pairs
that lie in different components after that are compared one by one, so every
link that could join two components is still found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.operators.components import linked_components
from starlane.session import stored

SIEVE_BITS = 1 << 26
_BUCKET_BITS = 1 << 15
# Items drawn from each token: one in the first round, which joins most groups, and more in those after it.
CENTRES = (1, 4)
# Pairs must have up to so many of their foremost tokens in common before their items are compared.
FOREMOST = 3
# Items are compared one by one once that takes this many pairs for each row of the index that is left.
PAIRS_PER_ROW = 4


def rekeyed(column: str) -> Column:
    """The column's value without the partitioning an aggregation left on it, so that a join can split hot keys."""
    return F.element_at(F.array(column), 1)


class Sieve:
    """A bitmap of fixed size that lets through all items of a table and few others."""

    def __init__(self, items: DataFrame, item: str):
        place = F.pmod(F.xxhash64(item), F.lit(SIEVE_BITS))
        rows = (items.select((place + 1).alias("place"))
                .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
        bits = np.zeros(SIEVE_BITS // 8, dtype=np.uint8)
        for bucket, own in rows:
            first = (bucket - 1) * _BUCKET_BITS // 8
            bits[first:first + len(own)] = np.frombuffer(own, dtype=np.uint8)
        self.bits = bits

    @staticmethod
    def place(item: Column) -> Column:
        return F.pmod(F.xxhash64(item), F.lit(SIEVE_BITS))

    def passes(self, places: np.ndarray) -> np.ndarray:
        return (self.bits[places >> 3] >> (places & 7)) & 1 > 0


def compare_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets (item, hashes: sorted unsigned 64-bit) have a Jaccard similarity of ``percent``."""
    left = sets.select(F.col("item").alias("a"), F.col("hashes").alias("x"))
    right = sets.select(F.col("item").alias("b"), F.col("hashes").alias("y"))
    joined = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "x", "y")
    kind = pairs.schema["a"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), dtype="<u8") for v in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return joined.mapInArrow(compare, f"a {kind}, b {kind}")


def _stars(shared: DataFrame, seed: int, centres: int, enough: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs of items with a few items chosen from each of their tokens, if they share enough tokens.

    The first choice falls on the item with the fewest tokens of its own: of
    near copies it is the least changed one, which most others resemble.
    """
    lone = F.col("lone") if seed == 0 else F.lit(0)
    chosen = shared.groupBy("token").agg(F.array_distinct(F.array(*[
        F.min(F.struct(lone.alias("lone"), F.xxhash64("item", F.lit(seed), F.lit(i)).alias("draw"), "item", "n", "label"))
        .dropFields("lone", "draw") for i in range(centres)])).alias("centres"))
    met = shared.join(chosen.select(rekeyed("token").alias("token"), "centres"), "token").select(
        "item", "n", "label", F.explode("centres").alias("centre"))
    return (met.where(F.col("label") != F.col("centre.label"))
            .groupBy(F.least("centre.item", "item").alias("a"), F.greatest("centre.item", "item").alias("b"),
                     enough(F.col("centre.n"), F.col("n")).alias("enough")).count()
            .where("count >= enough").select("a", "b"))


def _mixed(shared: DataFrame) -> DataFrame:
    """The rows of tokens that still lie in several components.

    ``inner`` tells whether a row belongs to its token's largest component, and
    ``pairs`` is its share of the token's pairs between components.
    """
    sizes = shared.groupBy("token", "label").agg(F.count(F.lit(1)).cast("double").alias("own"))
    mixed = (sizes.groupBy("token").agg(F.sum("own").alias("all"), F.sum(F.col("own") * F.col("own")).alias("inside"),
                                        F.max(F.struct("own", "label")).alias("largest")).where("largest.own < all"))
    return shared.join(mixed.select(rekeyed("token").alias("token"), F.col("largest.label").alias("largest"),
                                    ((F.col("all") - F.col("inside") / F.col("all")) / 2).alias("pairs")), "token") \
        .select("token", "place", "item", "n", "label", (F.col("label") == F.col("largest")).alias("inner"), "pairs")


def similar_components(items: DataFrame, alike: Callable[[DataFrame], DataFrame],
                       enough: Callable[[Column, Column], Column], known: DataFrame | None = None,
                       possible: Callable[[Column, Column, Column], Column] | None = None) -> DataFrame:
    """(node, component) of all items that are linked to another.

    ``items`` has each item's index tokens (item, n, tokens); ``enough`` tells
    how many tokens two items of given sizes share at least if they are alike,
    or null if their sizes rule it out; ``alike`` returns those of the given
    pairs (a, b) that are. ``known`` has links (a, b) found before.
    If the tokens of all items stand in one common order, ``possible`` tells
    whether items of given sizes can be alike with a given overlap; tokens so
    far back that too little is left behind them are then not paired.
    """
    index = items.select(F.posexplode("tokens").alias("place", "token"), "item", "n", F.size("tokens").alias("size"))
    tokens = index.groupBy("token").count().where("count > 1").select(rekeyed("token").alias("token"))
    shared = index.join(tokens, "token").groupBy("item", "n", "size").agg(
        F.collect_list(F.struct("token", "place")).alias("tokens"))
    shared = stored(shared.select(F.inline("tokens"), "item", "n", F.col("item").alias("label"),
                                  ((F.col("size") - F.size("tokens")) / F.col("size")).alias("lone")), "shared-tokens")
    links, before = known, None
    for seed in count():
        new = alike(stored(_stars(shared, seed, CENTRES[min(seed, len(CENTRES) - 1)], enough), "star-pairs"))
        labels = linked_components(new if links is None else links.unionByName(new))
        links = labels.select(F.col("node").alias("a"), F.col("component").alias("b"))
        shared = stored(_mixed(shared.select("token", "place", "item", "n").join(links.withColumnRenamed("a", "item"), "item", "left")
                               .select("token", "place", "item", "n", F.coalesce("b", "item").alias("label"))), "open-tokens")
        rows, pairs = shared.agg(F.count(F.lit(1)), F.sum("pairs")).first()
        if not rows:  # every token lies within one component
            return labels
        if pairs <= PAIRS_PER_ROW * rows or before and pairs > before / 2:
            break
        before = pairs
    # Members of a token's largest component are not paired with each other, however many there are.
    a, b = (shared.select("token", *[F.col(c).alias(f"{side}_{c}") for c in ("place", "item", "n", "label", "inner")])
            for side in ("a", "b"))
    least = enough(F.col("a_n"), F.col("b_n"))
    near = least.isNotNull()
    if possible is not None:
        least = F.when(near, F.least(least, F.lit(FOREMOST)))
        left = F.least(F.col("a_n") - F.col("a_place"), F.col("b_n") - F.col("b_place"))
        near = possible(F.col("a_n"), F.col("b_n"), left + FOREMOST - 1)
    rest = (a.where("not a_inner").join(b, "token")
            .where((F.col("b_inner") | (F.col("a_item") < F.col("b_item"))) & (F.col("a_label") != F.col("b_label")) & near)
            .groupBy(F.least("a_item", "b_item").alias("a"), F.greatest("a_item", "b_item").alias("b"), least.alias("enough")).count()
            .where("count >= enough"))
    more = alike(stored(rest.select("a", "b"), "other-pairs"))
    return linked_components(links.unionByName(more))
