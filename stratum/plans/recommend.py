"""Event recommendations: upcoming events nearby, by shared topics.

Members and events meet on a pair of keys, a map cell and a topic, so neither all
members and events of a city nor all followers of a topic are paired.  Events of one
group at one place differ for a member only in their id, so each such place carries
its few smallest event ids and is joined once, however many events it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.plans.gold import Layers

EARTH_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere between two points in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def map_cell(lat: Column, lon: Column, km: float) -> list[Column]:
    """Cube of ``km`` edge that holds the point, in space, so poles and the date line need no special case."""
    flat = F.cos(F.radians(lat))
    axes = (flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), F.sin(F.radians(lat)))
    return [F.floor(a * EARTH_KM / km).cast("int") for a in axes]


def best_events(
    members: DataFrame, follows: DataFrame, group_topics: DataFrame, events: DataFrame, as_of: Column,
    max_km: float = 50.0, k: int = 10,
) -> DataFrame:
    """Each member's ``k`` best upcoming events within ``max_km``, held by groups the member hasn't joined.

    ``members``: member_id, group_id, latitude, longitude per membership; ``follows``:
    member_id, topic_id; ``group_topics``: group_id, topic_id; ``events``: rows of the
    event fact.  An event's group must carry a topic the member follows.  Most common
    topics come first, then the nearest, then the smallest event_id.  A member with
    several places counts from the nearest.  Places with a missing coordinate don't
    count, and members without a fitting event have no row.
    """
    upcoming = events.where(
        (F.col("event_status") == "upcoming") & (F.col("event_at") >= as_of)
        & F.col("group_id").isNotNull() & F.col("venue_latitude").isNotNull() & F.col("venue_longitude").isNotNull()
    ).select("group_id", "event_id", F.col("venue_latitude").alias("v_lat"), F.col("venue_longitude").alias("v_lon"))
    first = Window.partitionBy("group_id", "v_lat", "v_lon").orderBy("event_id")
    places = upcoming.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k).groupBy(
        "group_id", "v_lat", "v_lon"
    ).agg(F.sort_array(F.collect_list("event_id")).alias("event_ids"))

    near = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    around = places.select("group_id", F.array(*map_cell(F.col("v_lat"), F.col("v_lon"), max_km)).alias("c"))
    for i, axis in enumerate("xyz"):
        around = around.select("*", F.explode(near).alias("d")).withColumn(axis, F.col("c")[i] + F.col("d")).drop("d")
    offers = around.select("group_id", "x", "y", "z").distinct().join(group_topics.distinct(), "group_id")

    homes = members.where("latitude is not null and longitude is not null").select(
        "member_id", "latitude", "longitude"
    ).distinct()
    x, y, z = map_cell(F.col("latitude"), F.col("longitude"), max_km)
    cells = homes.select("member_id", x.alias("x"), y.alias("y"), z.alias("z")).distinct()
    wishes = cells.join(follows.distinct(), "member_id")

    common = wishes.join(offers, ["x", "y", "z", "topic_id"]).groupBy("member_id", "group_id", "x", "y", "z").agg(
        F.count("*").alias("common_topics")
    ).groupBy("member_id", "group_id").agg(F.max("common_topics").alias("common_topics"))
    fresh = common.join(members.select("member_id", "group_id"), ["member_id", "group_id"], "left_anti")

    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("v_lat"), F.col("v_lon"))
    reached = fresh.join(homes, "member_id").join(places, "group_id").withColumn("distance_km", km).where(
        F.col("distance_km") <= max_km
    )
    one_each = reached.select("member_id", "common_topics", "distance_km", F.explode("event_ids").alias("event_id")).groupBy(
        "member_id", "event_id"
    ).agg(F.max("common_topics").alias("common_topics"), F.min("distance_km").alias("distance_km"))
    order = Window.partitionBy("member_id").orderBy(F.desc("common_topics"), "distance_km", "event_id")
    return one_each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "member_id", "event_id", F.col("rank").cast("long").alias("rank"), "common_topics", "distance_km"
    )


def recommend_events(spark: SparkSession, root: str) -> DataFrame:
    """Ten events for each member, counted from the day of the latest load."""
    L = Layers(spark, root)
    return best_events(
        L.silver("members").select("member_id", "group_id", "latitude", "longitude"),
        L.silver("members_topics").select("member_id", "topic_id"),
        L.silver("groups_topics").select("group_id", "topic_id"),
        L.fact(), L.as_of.cast("timestamp_ntz"),
    )
