"""Predicting event turnout: the share of yes-RSVPs who actually attended a past event.

Features come from the event (hour, weekday, fee, RSVP limit, duration, RSVP
volume), its group (size, rating) and its venue (rating, whether there is
one).  Past events with RSVPs and a head count are split deterministically by
a hash of the event id into training and held-out rows; a linear model is fit
on the training rows with Spark ML (the fit aggregates on executors) and every
eligible event gets a prediction, labelled with its split.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans.gold import Layers
from stratum.session import scratch_root

# One event in this many is held out for evaluation.
HOLDOUT_EVERY = 5
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def turnout_features(events: DataFrame, groups: DataFrame, venues: DataFrame) -> DataFrame:
    """One row per past event with RSVPs and a head count: label ``turnout`` and numeric features."""
    e = events.where(
        (F.col("event_status") == "past") & (F.col("yes_rsvp_count") > 0) & F.col("headcount").isNotNull()
    )
    g = groups.select("group_id", F.col("member_count").alias("_size"), F.col("rating").alias("_g_rating"))
    v = venues.select("venue_id", F.col("normalised_rating").alias("_v_rating"))
    j = e.join(g, "group_id", "left").join(v, "venue_id", "left")
    day = F.dayname(F.col("event_at"))
    feats = {
        "log_rsvps": F.log1p(F.col("yes_rsvp_count").cast("double")),
        "log_group_size": F.log1p(F.coalesce(F.col("_size"), F.lit(0)).cast("double")),
        "group_rating": F.coalesce(F.col("_g_rating"), F.lit(0.0)),
        "group_rating_missing": F.col("_g_rating").isNull().cast("double"),
        "venue_rating": F.coalesce(F.col("_v_rating"), F.lit(0.0)),
        "has_venue": F.col("venue_id").isNotNull().cast("double"),
        "has_fee": F.col("has_fee").cast("double"),
        "fee_amount": F.coalesce(F.col("fee_amount"), F.lit(0.0)),
        "has_limit": F.col("rsvp_limit").isNotNull().cast("double"),
        "hour": F.coalesce(F.hour(F.col("event_at")), F.lit(12)).cast("double"),
        "log_duration": F.log1p(F.greatest(F.coalesce(F.col("duration_minutes"), F.lit(0)), F.lit(0)).cast("double")),
        **{f"is_{d.lower()}": (day == d).cast("double") for d in WEEKDAYS[:-1]},
    }
    holdout = F.pmod(F.xxhash64(F.col("event_id")), F.lit(HOLDOUT_EVERY)) == 0
    return j.select(
        "event_id", "group_id",
        F.when(holdout, "test").otherwise("train").alias("split"),
        (F.col("headcount").cast("double") / F.col("yes_rsvp_count").cast("double")).alias("turnout"),
        *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in feats.items()],
    )


FEATURES = [
    "log_rsvps", "log_group_size", "group_rating", "group_rating_missing", "venue_rating", "has_venue", "has_fee",
    "fee_amount", "has_limit", "hour", "log_duration", *[f"is_{d.lower()}" for d in WEEKDAYS[:-1]],
]


def fit_turnout(rows: DataFrame, reg: float = 0.01):
    """Fit the scaler and linear model on the training rows; returns a function scoring any rows."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(rows)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(
        assembled.where(F.col("split") == "train")
    )
    train = scaler.transform(assembled.where(F.col("split") == "train"))
    model = LinearRegression(featuresCol="features", labelCol="turnout", regParam=reg, elasticNetParam=0.0).fit(train)

    def score(df: DataFrame) -> DataFrame:
        scored = model.transform(scaler.transform(VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(df)))
        return scored.select("event_id", "group_id", "split", "turnout", F.col("prediction").alias("predicted_turnout"))

    return score


def event_turnout_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted turnout for every past event with RSVPs and a head count, with its train/test split."""
    L = Layers(spark, root)
    rows = turnout_features(L.silver("events"), L.silver("groups"), L.silver("venues"))
    scratch_root(spark)
    rows = rows.checkpoint(eager=True)
    return fit_turnout(rows)(rows)
