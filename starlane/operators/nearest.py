"""The nearest of many points on a sphere, found through a grid that widens until the answer is certain.

Points are placed in space on a ball of radius 1 and space is cut into cubes.
Whatever lies within one cube's edge of a point is in its own cube or one
beside it, also at the poles and across the 180th meridian. Points that find
nothing that near go on with cubes four times as wide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.session import stored

EARTH_RADIUS_KM = 6371.0
FIRST_EDGE = 0.01
WIDEN = 4
# Distances that differ by less than a millimetre are equal.
DECIMALS = 6


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(edge: float) -> list[Column]:
    """The cube that holds a place with columns ``lat`` and ``lon``."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [F.floor(c / edge).cast("int") for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest(points: DataFrame, places: DataFrame, key: str, order: list[str]) -> DataFrame:
    """(key, the columns of ``order``, distance_km): for every point the nearest of all places.

    Both tables have ``lat`` and ``lon`` in degrees, neither null. ``key`` is
    distinct; ``order`` names the places' columns, which also decide among
    places equally near. Without places the result is empty.
    """
    # Of places at the same spot, only the first can be the answer.
    spots = stored(places.groupBy("lat", "lon").agg(F.min(F.struct(*order)).alias("place")), "places")
    left = stored(points.select(key, "lat", "lon"), "points")
    found, edge = None, FIRST_EDGE
    if spots.isEmpty():
        edge = 4.0
    while True:
        beside = F.array(F.lit(-1), F.lit(0), F.lit(1))
        cubes = left.select(key, F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
                            *[c.alias(f"own{i}") for i, c in enumerate(_cube(edge))])
        for i in range(3):
            cubes = cubes.withColumn(f"step{i}", F.explode(beside)).withColumn(
                f"c{i}", F.col(f"own{i}") + F.col(f"step{i}")).drop(f"step{i}", f"own{i}")
        near = cubes.join(spots.select("*", *[c.alias(f"c{i}") for i, c in enumerate(_cube(edge))]), ["c0", "c1", "c2"])
        distance = distance_km(F.col("lat1"), F.col("lon1"), F.col("lat"), F.col("lon"))
        best = near.groupBy(key).agg(F.min(F.struct(
            F.round(distance, DECIMALS).alias("rounded"), "place", distance.alias("distance_km"))).alias("best"))
        # The straight line through the ball is shorter than the way around it.
        sure = stored(best.where(2 * F.sin(F.col("best.distance_km") / (2 * EARTH_RADIUS_KM)) <= edge - 1e-9), "nearest")
        part = sure.select(key, "best.place.*", "best.distance_km")
        found = part if found is None else found.unionByName(part)
        if edge > 2:
            return found
        left = stored(left.join(sure.select(key), key, "left_anti"), "points")
        if left.isEmpty():
            return found
        edge *= WIDEN
