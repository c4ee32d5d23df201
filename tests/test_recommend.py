"""Event recommendations against a comparison of every member with every event."""

from collections import defaultdict
from datetime import datetime
from math import asin, cos, radians, sin, sqrt

import pytest

from stratum.plans.gold import Layers
from stratum.plans.recommend import best_events, recommend_events
from pyspark.sql import functions as F


def km(a, b):
    (p, q), (r, s) = ([radians(x) for x in point] for point in (a, b))
    return 2 * 6371 * asin(sqrt(min(1, sin((r - p) / 2) ** 2 + cos(p) * cos(r) * sin((s - q) / 2) ** 2)))


def slow_best(members, follows, group_topics, events, as_of, k=10):
    homes, joined, likes, carries = (defaultdict(set) for _ in range(4))
    for m, g, lat, lon in members:
        joined[m].add(g)
        if lat is not None and lon is not None:
            homes[m].add((lat, lon))
    for m, t in follows:
        likes[m].add(t)
    for g, t in group_topics:
        carries[g].add(t)
    events = [e for e in events if e[2] == "upcoming" and e[3] and e[3] >= as_of and None not in (e[1], e[4], e[5])]
    out = {}
    for m in homes:
        fits = []
        for event, group, _, _, lat, lon in events:
            common = len(likes[m] & carries[group])
            if common and group not in joined[m] and (d := min(km(h, (lat, lon)) for h in homes[m])) <= 50:
                fits.append((-common, round(d, 6), event))
        for rank, (common, d, event) in enumerate(sorted(fits)[:k], 1):
            out[m, event] = (rank, -common, pytest.approx(d, abs=1e-5))
    return out


def test_recommendations_equal_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    L = Layers(spark, root)
    rows = lambda df, *c: [tuple(r) for r in df.select(*c).collect()]
    expected = slow_best(
        rows(L.silver("members"), "member_id", "group_id", "latitude", "longitude"),
        rows(L.silver("members_topics"), "member_id", "topic_id"),
        rows(L.silver("groups_topics"), "group_id", "topic_id"),
        rows(L.fact(), "event_id", "group_id", "event_status", "event_at", "venue_latitude", "venue_longitude"),
        datetime(2025, 6, 2),
    )
    found = {(r.member_id, r.event_id): (r["rank"], r.common_topics, r.distance_km) for r in recommend_events(spark, root).collect()}
    assert expected and found == expected


def test_places_at_the_date_line_and_many_events_at_one_place(spark):
    # Made-up members and events: two homes of one member, and a group with more events than are suggested.
    as_of = datetime(2025, 6, 2)
    members = [(1, 5, 0.0, 179.9), (1, 6, 60.0, 10.0), (2, 7, None, 3.0), (3, 9, 0.0, -179.9)]
    follows = [(1, 1), (1, 2), (2, 1), (3, 1), (3, 1)]
    group_topics = [(9, 1), (9, 2), (8, 1), (5, 1)]
    events = [(f"e{i:02}", 9, "upcoming", as_of, 0.0, -179.9) for i in range(15)]
    events += [("a", 8, "upcoming", as_of, 60.0, 10.1), ("b", 5, "upcoming", as_of, 60.0, 10.0), ("c", 8, "past", as_of, 0.0, 180.0), ("d", 8, "upcoming", as_of, 0.0, 178.0)]
    found = best_events(
        spark.createDataFrame(members, "member_id long, group_id long, latitude double, longitude double"),
        spark.createDataFrame(follows, "member_id long, topic_id long"),
        spark.createDataFrame(group_topics, "group_id long, topic_id long"),
        spark.createDataFrame(events, "event_id string, group_id long, event_status string, event_at timestamp_ntz, venue_latitude double, venue_longitude double"),
        F.lit(as_of).cast("timestamp_ntz"),
    )
    assert {(r.member_id, r.event_id): (r["rank"], r.common_topics, r.distance_km) for r in found.collect()} == slow_best(members, follows, group_topics, events, as_of)
