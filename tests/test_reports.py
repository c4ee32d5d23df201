"""Accounting reports over the silver loads."""

import pytest
from pyspark.sql import functions as F

from stratum.feeds import FEEDS
from stratum.plans import  silver
from stratum.sources.raw import read_feed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    import os

    path = os.path.join(data_dir, request.param)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)


def test_merge_stats_account_for_every_row(spark, root):
    stats = silver.silver_merge_stats(spark, root)
    rejects = silver.silver_rejects(spark, root).groupBy("feed", "batch_at").count()
    for r in stats.join(rejects, ["feed", "batch_at"], "left").collect():
        assert r.rejected == (r["count"] or 0)
    landed = {}
    for n in FEEDS:
        for r in read_feed(spark, root, n).groupBy("_loaded_at").count().collect():
            landed[(n, r[0])] = r[1]
    got = {(r.feed, r.batch_at): r.rejected + r.superseded + r.inserted + r.updated + r.unchanged for r in stats.collect()}
    assert got == landed
    inserted = dict(stats.groupBy("feed").agg(F.sum("inserted")).collect())
    for n in FEEDS:
        assert inserted[n] == silver.silver_state(spark, root, n).count()
