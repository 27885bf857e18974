"""Geographic jobs: clusters of nearby restaurants of the same risk class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components
from ..session import stored
from ..sources.readers import read_table

EARTH_KM = 6371.0
CHUNK = 256


def great_circle(lat_a: Column, long_a: Column, lat_b: Column, long_b: Column) -> Column:
    """Kilometres between two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(long_a, long_b)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def nearby_clusters(points: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """``points`` (``id``, ``kind``, ``latitude``, ``longitude``) with ``cluster_id`` and ``size``.

    A cluster holds all points of a kind that chains of neighbours within
    ``radius_km`` connect; its id is its smallest ``id``.  Points without
    coordinates are left out.

    Space is cut into cubes so small that all points of a cube are neighbours.
    So a crowded cube is one node, whatever it holds.  Two cubes are linked if
    their first points are neighbours, which settles most crowded ones.
    Otherwise the points of one meet those of the other in chunks.
    """
    edge = 0.56 * radius_km  # a cube's diagonal is 0.97 of the radius
    lat, long = F.radians("latitude"), F.radians("longitude")
    places = [F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat)]
    cube = F.struct(*[F.floor(EARTH_KM * p / edge).alias(c) for p, c in zip(places, "xyz", strict=True)])
    placed = stored(points.where("latitude IS NOT NULL AND longitude IS NOT NULL").withColumn("cube", cube), "places")
    nodes = stored(placed.groupBy("kind", "cube").agg(
        F.min(F.struct("id", "latitude", "longitude")).alias("first")), "cubes")

    steps = F.sequence(F.lit(-2), F.lit(2))
    moved = nodes.select("kind", F.col("cube").alias("a"), F.col("first").alias("first_a"), F.explode(steps).alias("dx"))
    for axis in ("dy", "dz"):
        moved = moved.withColumn(axis, F.explode(steps))
    moved = moved.withColumn("b", F.struct(*[(F.col(f"a.{c}") + F.col(f"d{c}")).alias(c) for c in "xyz"])).where("a < b")
    near = lambda a, b: great_circle(a["latitude"], a["longitude"], b["latitude"], b["longitude"]) <= radius_km
    pairs = stored(moved.join(nodes.select("kind", F.col("cube").alias("b"), F.col("first").alias("first_b")), ["kind", "b"])
                   .select("kind", "a", "b", near(F.col("first_a"), F.col("first_b")).alias("linked")), "cube-pairs")
    at = F.struct("latitude", "longitude")
    distinct = placed.select("kind", "cube", at.alias("at")).distinct()
    sizes = distinct.groupBy("kind", "cube").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    chunks = (distinct.join(sizes, ["kind", "cube"]).groupBy("kind", F.col("cube").alias("b"), F.pmod(F.xxhash64("at"), "chunks"))
              .agg(F.collect_list("at").alias("others")))
    met = (pairs.where("not linked").join(distinct.withColumnRenamed("cube", "a"), ["kind", "a"]).join(chunks, ["kind", "b"])
           .where(F.exists("others", lambda o: near(F.col("at"), o))).select("kind", "a", "b").distinct())
    node = lambda c: F.struct("kind", F.col(c).alias("cube"))
    groups = components(pairs.where("linked").select("kind", "a", "b").unionByName(met).select(node("a").alias("a"), node("b").alias("b")))
    named = nodes.select("kind", "cube", node("cube").alias("id")).join(groups, "id", "left").select(
        "kind", "cube", F.coalesce("component", "id").alias("component"))
    members = placed.join(named, ["kind", "cube"])
    totals = members.groupBy("component").agg(F.min("id").alias("cluster_id"), F.count("*").alias("size"))
    return members.join(totals, "component").select(*points.columns, "cluster_id", "size")


def risk_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of restaurants within half a kilometre of each other that people gave the same risk label."""
    labels = read_table(spark, data_dir, "crowd_labels").where(F.col("risk").isin(0, 1, 2)).select("yelp_id", "risk").distinct()
    places = read_table(spark, data_dir, "businesses").select(F.col("business_id").alias("yelp_id"), "latitude", "longitude")
    points = labels.join(places, "yelp_id").select(F.col("yelp_id").alias("id"), F.col("risk").alias("kind"), "latitude", "longitude")
    return nearby_clusters(points).select(F.col("id").alias("yelp_id"), F.col("kind").alias("risk"), "cluster_id", "size",
                                          "latitude", "longitude")
