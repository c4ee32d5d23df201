"""Merging batches into current-state tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.feeds import feed
from stratum.plans.silver import apply_batches, silver_state
from stratum.sources.raw import raw_schema, read_feed

T = [dt.datetime(2025, 6, 2, 6, 0) + dt.timedelta(minutes=15 * i) for i in range(5)]


def city_row(members, lat, t, name="Springfield"):
    """A made-up landed city row for the test."""
    # city, city_id, country, distance, latitude, localized_country_name, longitude, member_count, ranking, state, zip
    return (name, " 1 ", "us", "0", lat, "United States", "5.0", members, "3", None, None, t, "raw/cities/cities_1.csv")


def city_batches(spark):
    rows = [
        city_row("10", "1.0", T[0]), city_row("20", "2.0", T[0]),
        city_row("20", "9.0", T[1]),
        city_row("5", "9.0", T[2]),
        city_row("-1", "9.0", T[4]),
    ]
    return spark.createDataFrame(rows, raw_schema(feed("cities")))


def test_city_merge_sequence_all_at_once(spark):
    out = apply_batches(city_batches(spark), feed("cities")).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.total_members, r.latitude, r.country_code) == (None, 2.0, "US")
    assert (r.loaded_at, r.updated_at, r._merge_action) == (T[0], T[4], "UPDATE")


@pytest.mark.parametrize("stop,expected", [
    (1, (20, 2.0, T[0], T[0], "INSERT")),
    (2, (20, 2.0, T[0], T[0], "INSERT")),
    (3, (5, 2.0, T[0], T[2], "UPDATE")),
    (4, (5, 2.0, T[0], T[2], "UPDATE")),
    (5, (None, 2.0, T[0], T[4], "UPDATE")),
])
def test_city_merge_sequence_batch_by_batch(spark, stop, expected):
    raw = city_batches(spark)
    f = feed("cities")
    state = None
    for t in T[:stop]:
        batch = raw.where(F.col("_loaded_at") == F.lit(t))
        state = apply_batches(batch, f, stored=state)
        state = spark.createDataFrame(state.collect(), state.schema)
    r = state.collect()
    r = r[0] if r else None
    assert (r.total_members, r.latitude, r.loaded_at, r.updated_at, r._merge_action) == expected


@pytest.mark.parametrize("name", ["events", "members", "groups", "groups_topics"])
def test_replay_equals_batch_by_batch(spark, data_dir, name):
    """Merging all batches in one plan equals merging them one at a time."""
    root = f"{data_dir}/sf0.001"
    f = feed(name)
    raw = read_feed(spark, root, name)
    times = [r[0] for r in raw.select("_loaded_at").distinct().orderBy("_loaded_at").collect()]
    state = None
    for t in times:
        state = apply_batches(raw.where(F.col("_loaded_at") == F.lit(t)), f, stored=state)
        state = spark.createDataFrame(state.collect(), state.schema)
    at_once = silver_state(spark, root, name)
    assert sorted(state.collect()) == sorted(at_once.collect())


@pytest.mark.parametrize("name", ["events", "members", "cities", "groups_topics", "members_topics"])
def test_keys_unique_and_rerun_changes_nothing(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    f = feed(name)
    state = silver_state(spark, root, name)
    assert state.count() == state.select(*f.keys).distinct().count()
    raw = read_feed(spark, root, name)
    latest = raw.agg(F.max("_loaded_at")).first()[0]
    replay = raw.where(F.col("_loaded_at") == F.lit(latest)).withColumn(
        "_loaded_at", F.lit(latest + dt.timedelta(hours=1))
    )
    again = apply_batches(replay, f, stored=state)
    drop = [c for c in ("updated_at", "row_hash") if c in state.columns]
    assert sorted(again.drop(*drop).collect()) == sorted(state.drop(*drop).collect())


def test_bridge_keeps_first_pair(spark):
    f = feed("groups_topics")
    rows = [
        ("5", "k-b", "Beta", "1", T[0], "raw/groups_topics/groups_topics_1.csv"),
        ("5", "k-a", " Alpha ", "1", T[0], "raw/groups_topics/groups_topics_1.csv"),
        ("5", "k-z", "Aardvark", "1", T[1], "raw/groups_topics/groups_topics_2.csv"),
        ("abc", "k", "Junk", "1", T[1], "raw/groups_topics/groups_topics_2.csv"),
    ]
    out = apply_batches(spark.createDataFrame(rows, raw_schema(f)), f).collect()
    assert [(r.group_id, r.topic_id, r.topic_name, r.url_key, r.loaded_at, r._merge_action) for r in out] == [
        (1, 5, "Alpha", "k-a", T[0], "INSERT")
    ]
