"""Turnout model: whole eligible set scored, deterministic split, better than the mean on held-out rows."""

from pyspark.sql import functions as F

from stratum.plans.gold import Layers
from stratum.plans.turnout import event_turnout_model


def test_turnout_beats_the_mean_on_held_out_events(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = event_turnout_model(spark, root)
    ev = Layers(spark, root).silver("events").where(
        (F.col("event_status") == "past") & (F.col("yes_rsvp_count") > 0) & F.col("headcount").isNotNull()
    )
    assert out.count() == ev.count() == out.select("event_id").distinct().count()
    mean_train = out.where(F.col("split") == "train").agg(F.avg("turnout")).first()[0]
    test = out.where(F.col("split") == "test")
    r = test.agg(
        F.avg((F.col("turnout") - F.col("predicted_turnout")) ** 2).alias("model"),
        F.avg((F.col("turnout") - F.lit(mean_train)) ** 2).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r.n > 50
    assert r.model < r.mean
    again = event_turnout_model(spark, root).select("event_id", "split")
    assert sorted(again.collect()) == sorted(out.select("event_id", "split").collect())
