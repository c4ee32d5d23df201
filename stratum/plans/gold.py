"""Gold tables: the denormalised event fact and six aggregate marts.

The marts answer "per city / category / topic / group / venue" questions that
the naive form computes by chaining one-to-many joins and then aggregating.
Those joins multiply rows (a group with 50 events and 3 topics becomes 150
rows) and the multiplication changes sums and means.  Here every mart first
reduces events to one row per group (``group_event_measures``), then joins
small per-group rows upward, and reproduces the multiplied numbers exactly
with weights:

* ``w = max(1, events of the group)`` - how often a group row repeats after the event join;
* ``t = max(1, topics of the group)`` - repeats after the group-topic join;
* ``k = max(1, members interested in the topic)`` - repeats after the member-topic join.

``weighting="joined"`` gives those multiplied figures; ``weighting="entity"``
counts each group and event once, as the measures' names describe.

Fractional sums are taken as decimals so results do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import columns as C
from stratum.feeds import FEEDS, LOADED_AT
from stratum.plans.silver import silver_state
from stratum.session import stored
from stratum.sources.raw import read_feed

JOINED = "joined"
ENTITY = "entity"
DEC = "decimal(38,6)"
INT_DEC = "decimal(38,0)"


def run_time_column(run_time) -> Column:
    """The run's clock as a zone-free timestamp: a literal text time or a timestamp column."""
    if isinstance(run_time, str):
        return F.lit(run_time).cast("timestamp_ntz")
    return run_time


def latest_load_time(spark: SparkSession, root: str) -> Column:
    """Latest ``_loaded_at`` over all nine landed feeds: the clock of a full replay.

    Returned as an uncorrelated scalar subquery, so it is evaluated once inside
    the plan that uses it (reading only the lineage column) instead of as a
    separate job while the plan is built.
    """
    frames = [read_feed(spark, root, n).select(LOADED_AT) for n in FEEDS]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.agg(F.max(LOADED_AT)).scalar()


class Layers:
    """Current-state tables and the fact for one landed root, each stored on first use.

    Marts read the stored tables, so cleaning and merging run once per instance
    and a mart scans only the columns it needs.  ``states`` gives current-state
    tables that exist already.
    """

    def __init__(
        self, spark: SparkSession, root: str, run_time=None, as_of: str | None = None,
        states: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._run_time = run_time
        self._as_of = as_of
        self._frames: dict[str, DataFrame] = dict(states or {})

    @property
    def run_time(self) -> Column:
        """The run clock: the given time, else the latest load time of the landed feeds."""
        if self._run_time is None:
            self._run_time = latest_load_time(self.spark, self.root)
        return run_time_column(self._run_time)

    @property
    def as_of(self) -> Column:
        """Reference date for recency: the given date, else the date of the run clock."""
        if self._as_of is not None:
            return F.lit(self._as_of).cast("date")
        return self.run_time.cast("date")

    def silver(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = stored(silver_state(self.spark, self.root, name), f"current-{name}")
        return self._frames[name]

    def fact(self) -> DataFrame:
        if "fact" not in self._frames:
            # Events and their long texts are seldom needed beside the fact, so they aren't stored for it.
            events = self._frames["events"] if "events" in self._frames else silver_state(self.spark, self.root, "events")
            fact = fact_events(events, self.silver("groups"), self.silver("venues"), self.run_time)
            self._frames["fact"] = stored(fact, "fact-events")
        return self._frames["fact"]


# ------------------------------------------------------------------ fact

FACT_COLUMNS = [
    "event_id", "event_name", "event_status", "visibility", "event_at", "event_month", "event_week",
    "event_day_name", "duration_minutes", "has_fee", "fee_amount", "fee_currency", "confirmed_attendees",
    "maybe_attendees", "waitlist_count", "rsvp_limit", "rsvp_fill_rate_pct", "rating_average", "rating_count",
    "group_id", "group_name", "category_id", "category_name", "group_member_count", "group_rating", "join_mode",
    "city_id", "city", "state_code", "country_code", "timezone", "venue_id", "venue_name", "venue_city",
    "venue_address", "venue_latitude", "venue_longitude", "venue_normalised_rating", "event_url", "_gold_loaded_at",
]

# Columns of the fact that a change-detecting merge compares and refreshes.
FACT_WATCHED = [
    "event_status", "confirmed_attendees", "maybe_attendees", "waitlist_count", "rsvp_fill_rate_pct",
    "rating_average", "rating_count", "group_member_count",
]


def fact_events(events: DataFrame, groups: DataFrame, venues: DataFrame, run_time: Column | str) -> DataFrame:
    """One row per current event with calendar fields, attendance, and group and venue attributes.

    Orphan events (unknown group or venue) stay, with NULL attributes.  Both
    joins are many-to-one left joins on the dimension key; adaptive execution
    broadcasts a small dimension and splits the very large group's partition.
    """
    g = groups.select(
        "group_id", F.col("group_name").alias("_g_name"), "category_id", "category_name",
        F.col("member_count").alias("group_member_count"), F.col("rating").alias("group_rating"),
        "join_mode", "city_id", "city", "state_code", "country_code", "timezone",
    )
    v = venues.select(
        "venue_id", F.col("address").alias("venue_address"), F.col("latitude").alias("_v_lat"),
        F.col("longitude").alias("_v_lon"), F.col("normalised_rating").alias("venue_normalised_rating"),
    )
    e = events.select(
        "event_id", "event_name", "event_status", "visibility", "event_at", "duration_minutes", "has_fee",
        "fee_amount", "fee_currency", "yes_rsvp_count", "maybe_rsvp_count", "waitlist_count", "rsvp_limit",
        "rating_average", "rating_count", "group_id", "venue_id", "venue_name", "venue_city", "event_url",
    )
    joined = e.join(g, "group_id", "left").join(v, "venue_id", "left")
    return fact_columns(joined, run_time)


def fact_columns(joined: DataFrame, run_time, extra=()) -> DataFrame:
    """Fact columns from event columns joined with renamed group (``_g_name`` ...) and venue columns.

    ``extra`` columns are carried through after the fact's own columns.
    """
    return joined.select(
        "event_id", "event_name", "event_status", "visibility", "event_at",
        C.month_start(F.col("event_at")).alias("event_month"),
        C.week_start(F.col("event_at")).alias("event_week"),
        C.day_name(F.col("event_at")).alias("event_day_name"),
        "duration_minutes", "has_fee", "fee_amount", "fee_currency",
        F.coalesce("yes_rsvp_count", F.lit(0)).alias("confirmed_attendees"),
        F.coalesce("maybe_rsvp_count", F.lit(0)).alias("maybe_attendees"),
        F.coalesce("waitlist_count", F.lit(0)).alias("waitlist_count"),
        F.coalesce("rsvp_limit", F.lit(0)).alias("rsvp_limit"),
        C.fill_rate(F.col("yes_rsvp_count"), F.col("rsvp_limit")).alias("rsvp_fill_rate_pct"),
        "rating_average", "rating_count", "group_id",
        F.col("_g_name").alias("group_name"), "category_id", "category_name", "group_member_count",
        "group_rating", "join_mode", "city_id", "city", "state_code", "country_code", "timezone",
        "venue_id", "venue_name", "venue_city", "venue_address",
        F.col("_v_lat").alias("venue_latitude"), F.col("_v_lon").alias("venue_longitude"),
        "venue_normalised_rating", "event_url", run_time_column(run_time).alias("_gold_loaded_at"), *extra,
    )


# ------------------------------------------------------------------ shared helpers

def dsum(c: Column) -> Column:
    """Exact sum of a fractional column (as a decimal)."""
    return F.sum(c.cast(DEC))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL.

    Both parts are exact sums, so one final division keeps the result independent of row order.
    """
    return num.cast("double") / F.nullif(den, F.lit(0)).cast("double")


def group_event_measures(fact: DataFrame, keys=("group_id",)) -> DataFrame:
    """One row per group holding additive parts of every event measure.

    Counts, sums and non-NULL counts can be added across groups, so city,
    category and topic marts combine these rows instead of re-reading events.
    The fact has one row per event, so plain counts are distinct counts.
    """
    return fact.groupBy(*keys).agg(
        F.count("event_id").alias("n_events"),
        F.count_if(F.col("event_status") == "upcoming").alias("n_upcoming"),
        F.count_if(F.col("event_status") == "past").alias("n_past"),
        F.count_if(F.col("has_fee")).alias("n_paid"),
        F.sum("confirmed_attendees").alias("sum_att"),
        F.count("confirmed_attendees").alias("n_att"),
        F.max("confirmed_attendees").alias("max_att"),
        dsum(F.col("rsvp_fill_rate_pct")).alias("sum_fill"),
        F.count("rsvp_fill_rate_pct").alias("n_fill"),
        dsum(F.when(F.col("has_fee"), F.col("fee_amount"))).alias("sum_fee"),
        F.count(F.when(F.col("has_fee"), F.col("fee_amount"))).alias("n_fee"),
        dsum(F.col("rating_average")).alias("sum_rating"),
        F.count("rating_average").alias("n_rating"),
        F.count_distinct("venue_id").alias("n_venues"),
    )


def weighted_groups(groups: DataFrame, measures: DataFrame) -> DataFrame:
    """Silver groups with their event measures and the event fan-out weight ``w``."""
    g = groups.select("group_id", "city_id", "category_id", "country_code", "member_count", "rating")
    return g.join(measures, "group_id", "left").withColumn(
        "w", F.greatest(F.coalesce(F.col("n_events"), F.lit(0)), F.lit(1))
    )


def group_size_measures(weighting: str) -> dict[str, Column]:
    """Size and rating aggregates over weighted group rows."""
    size, rating, w = F.col("member_count"), F.col("rating"), F.col("w")
    if weighting == JOINED:
        total = F.sum((w.cast(INT_DEC) * size.cast(INT_DEC)))
        out = {
            "avg_size": ratio(F.sum((w.cast(INT_DEC) * size.cast(INT_DEC))), F.sum(F.when(size.isNotNull(), w))),
            "avg_rating": ratio(F.sum(w.cast(DEC) * rating.cast(DEC)), F.sum(F.when(rating.isNotNull(), w))),
            "total_size": total,
        }
    elif weighting == ENTITY:
        out = {
            "avg_size": ratio(F.sum(size.cast(INT_DEC)), F.count(size)),
            "avg_rating": ratio(dsum(rating), F.count(rating)),
            "total_size": F.sum(size.cast(INT_DEC)),
        }
    else:
        raise ValueError(f"weighting must be '{JOINED}' or '{ENTITY}', not {weighting!r}")
    return out


def event_rollup() -> dict[str, Column]:
    """Event aggregates over per-group rows (each event counted once)."""
    return {
        "total_events": F.sum("n_events"),
        "upcoming": F.sum("n_upcoming"),
        "paid": F.sum("n_paid"),
        "sum_att": F.sum("sum_att"),
        "n_att": F.sum("n_att"),
        "sum_fee": F.sum("sum_fee"),
        "n_fee": F.sum("n_fee"),
    }


def zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


# ------------------------------------------------------------------ group performance

GROUP_PERFORMANCE_MEASURES = [
    "total_events", "upcoming_events", "past_events", "avg_attendees_per_event", "max_attendees_event",
    "total_confirmed_attendees", "avg_rsvp_fill_rate_pct", "paid_events_count", "avg_event_fee",
    "avg_event_rating", "distinct_venues_used", "group_topics", "total_topics",
]
GROUP_PERFORMANCE_WATCHED = ["total_events", "total_confirmed_attendees", "member_count", "avg_rsvp_fill_rate_pct"]


def group_performance(
    groups: DataFrame, fact: DataFrame, groups_topics: DataFrame, run_time: Column | str, weighting: str = JOINED
) -> DataFrame:
    """Per group: activity, attendance, fees, ratings, venues and topics."""
    return performance_rows(groups, group_event_measures(fact), groups_topics, run_time, weighting)


def performance_rows(groups: DataFrame, measures: DataFrame, groups_topics: DataFrame, run_time, weighting: str = JOINED) -> DataFrame:
    """Group performance from event measures per group."""
    topics = groups_topics.groupBy("group_id").agg(
        F.count("topic_id").alias("n_topics"), C.sorted_distinct_list("topic_name").alias("topic_list")
    )
    j = groups.join(measures, "group_id", "left").join(topics, "group_id", "left")
    return performance_columns(j, run_time, weighting)


def performance_columns(j: DataFrame, run_time, weighting: str = JOINED, extra=()) -> DataFrame:
    """Group performance columns from group attributes joined with event measures and topic lists."""
    t = F.greatest(F.coalesce(F.col("n_topics"), F.lit(0)), F.lit(1))
    total_att = F.col("sum_att") * t if weighting == JOINED else F.col("sum_att")
    if weighting not in (JOINED, ENTITY):
        raise ValueError(weighting)
    return j.select(
        "group_id", "group_name", "city", "state_code", "country_code", "category_id", "category_name",
        "member_count", F.col("rating").alias("group_rating"), "join_mode",
        F.col("created_at").alias("group_created_at"),
        zero("n_events").alias("total_events"), zero("n_upcoming").alias("upcoming_events"),
        zero("n_past").alias("past_events"),
        ratio(F.col("sum_att"), F.col("n_att")).alias("avg_attendees_per_event"),
        F.col("max_att").alias("max_attendees_event"),
        total_att.cast("long").alias("total_confirmed_attendees"),
        ratio(F.col("sum_fill"), F.col("n_fill")).alias("avg_rsvp_fill_rate_pct"),
        zero("n_paid").alias("paid_events_count"),
        ratio(F.col("sum_fee"), F.col("n_fee")).alias("avg_event_fee"),
        ratio(F.col("sum_rating"), F.col("n_rating")).alias("avg_event_rating"),
        zero("n_venues").alias("distinct_venues_used"),
        F.coalesce(F.col("topic_list"), F.lit("")).alias("group_topics"),
        zero("n_topics").alias("total_topics"),
        run_time_column(run_time).alias("_gold_loaded_at"), *extra,
    )


# ------------------------------------------------------------------ venue stats

VENUE_STATS_MEASURES = [
    "total_events_hosted", "distinct_groups", "distinct_categories", "avg_attendees", "max_attendees",
    "total_attendees", "avg_event_rating", "paid_events_hosted",
]
VENUE_STATS_WATCHED = ["total_events_hosted", "total_attendees", "avg_event_rating", "distinct_groups"]


def venue_stats(venues: DataFrame, fact: DataFrame, run_time: Column | str) -> DataFrame:
    """Per venue: events hosted, groups and categories seen, attendance, ratings and paid events.

    Events are first reduced per (venue, group), so categories per venue are a
    small set of ids.
    """
    j = venues.join(venue_measures(fact), "venue_id", "left")
    return venue_columns(j, run_time)


def venue_measures(fact: DataFrame, keys=("venue_id",)) -> DataFrame:
    """Per venue (and any extra ``keys``) event measures, reduced per group first."""
    per_group = (
        fact.where(F.col("venue_id").isNotNull())
        .groupBy(*keys, "group_id")
        .agg(
            F.count("event_id").alias("n_events"), F.collect_set("category_id").alias("categories"),
            F.sum("confirmed_attendees").alias("sum_att"), F.count("confirmed_attendees").alias("n_att"),
            F.max("confirmed_attendees").alias("max_att"), dsum(F.col("rating_average")).alias("sum_rating"),
            F.count("rating_average").alias("n_rating"), F.count_if(F.col("has_fee")).alias("n_paid"),
        )
    )
    return per_group.groupBy(*keys).agg(
        F.sum("n_events").alias("n_events"), F.count("group_id").alias("n_groups"),
        F.size(F.array_distinct(F.flatten(F.collect_list("categories")))).alias("n_categories"),
        F.sum("sum_att").alias("sum_att"), F.sum("n_att").alias("n_att"), F.max("max_att").alias("max_att"),
        F.sum("sum_rating").alias("sum_rating"), F.sum("n_rating").alias("n_rating"),
        F.sum("n_paid").alias("n_paid"),
    )


def venue_columns(j: DataFrame, run_time, extra=()) -> DataFrame:
    """Venue stats columns from venue attributes joined with ``venue_measures``."""
    return j.select(
        "venue_id", "venue_name", "address", "city", "state_code", "country_code", "latitude", "longitude",
        F.col("rating").alias("venue_rating"), F.col("rating_count").alias("venue_rating_count"),
        "normalised_rating",
        zero("n_events").alias("total_events_hosted"), zero("n_groups").alias("distinct_groups"),
        zero("n_categories").alias("distinct_categories"),
        ratio(F.col("sum_att"), F.col("n_att")).alias("avg_attendees"),
        F.col("max_att").alias("max_attendees"), F.col("sum_att").cast("long").alias("total_attendees"),
        ratio(F.col("sum_rating"), F.col("n_rating")).alias("avg_event_rating"),
        zero("n_paid").alias("paid_events_hosted"),
        run_time_column(run_time).alias("_gold_loaded_at"), *extra,
    )


# ------------------------------------------------------------------ city stats

def city_stats(
    cities: DataFrame, groups: DataFrame, fact: DataFrame, run_time: Column | str, weighting: str = JOINED
) -> DataFrame:
    """Per city: groups, categories, group sizes and ratings, events, attendance and venues.

    Events belong to a city through their group's current city.  Distinct
    venues are not additive across groups, so they are counted from distinct
    (group, venue) pairs mapped to cities.
    """
    return city_rows(cities, groups, group_event_measures(fact), fact, run_time, weighting)


def city_rows(
    cities: DataFrame, groups: DataFrame, measures: DataFrame, visits: DataFrame, run_time, weighting: str = JOINED
) -> DataFrame:
    """City stats from event measures per group; ``visits`` holds each group's venue ids."""
    wg = weighted_groups(groups, measures)
    sizes = group_size_measures(weighting)
    ev = event_rollup()
    per_city = wg.where(F.col("city_id").isNotNull()).groupBy("city_id").agg(
        F.count("group_id").alias("n_groups"),
        F.count_distinct("category_id").alias("n_categories"),
        F.max("member_count").alias("largest"),
        sizes["avg_size"].alias("avg_size"), sizes["total_size"].alias("total_size"),
        sizes["avg_rating"].alias("avg_rating"),
        *[v.alias(k) for k, v in ev.items()],
    )
    venues = city_venue_counts(groups, visits, "city_id")
    j = cities.join(per_city, "city_id", "left").join(venues, "city_id", "left")
    return j.select(
        "city_id", "city_name", "state_code", "country_code", "country_name", "latitude", "longitude",
        F.col("total_members").alias("city_registered_members"), "popularity_ranking",
        zero("n_groups").alias("total_groups"), zero("n_categories").alias("distinct_categories"),
        F.col("avg_size").alias("avg_members_per_group"), F.col("largest").alias("largest_group_size"),
        F.col("total_size").cast("long").alias("total_group_memberships"),
        F.col("avg_rating").alias("avg_group_rating"),
        zero("total_events").alias("total_events"), zero("upcoming").alias("upcoming_events"),
        ratio(F.col("sum_att"), F.col("n_att")).alias("avg_event_attendees"),
        F.col("sum_att").cast("long").alias("total_attendees"), zero("paid").alias("paid_events"),
        zero("n_venues").alias("distinct_venues"),
        run_time_column(run_time).alias("_gold_loaded_at"),
    )


def city_venue_counts(groups: DataFrame, fact: DataFrame, level: str) -> DataFrame:
    """Distinct venue ids per ``level`` (a group attribute) over the groups' events."""
    pairs = fact.where(F.col("venue_id").isNotNull()).select("group_id", "venue_id").distinct()
    g = groups.select("group_id", level).where(F.col(level).isNotNull())
    return pairs.join(g, "group_id").groupBy(level).agg(F.count_distinct("venue_id").alias("n_venues"))


# ------------------------------------------------------------------ category summary

def category_summary(
    categories: DataFrame, groups: DataFrame, fact: DataFrame, run_time: Column | str, weighting: str = JOINED
) -> DataFrame:
    """Per category: reach (groups, cities, countries), group sizes and ratings, events, attendance and fees."""
    return category_rows(categories, groups, group_event_measures(fact), run_time, weighting)


def category_rows(categories: DataFrame, groups: DataFrame, measures: DataFrame, run_time, weighting: str = JOINED) -> DataFrame:
    """Category summary from event measures per group."""
    wg = weighted_groups(groups, measures)
    sizes = group_size_measures(weighting)
    ev = event_rollup()
    per_cat = wg.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count("group_id").alias("n_groups"),
        F.count_distinct("city_id").alias("n_cities"),
        F.count_distinct("country_code").alias("n_countries"),
        sizes["avg_size"].alias("avg_size"), sizes["total_size"].alias("total_size"),
        sizes["avg_rating"].alias("avg_rating"),
        *[v.alias(k) for k, v in ev.items()],
    )
    j = categories.join(per_cat, "category_id", "left")
    return j.select(
        "category_id", "category_name", "short_name",
        zero("n_groups").alias("total_groups"), zero("n_cities").alias("cities_with_groups"),
        zero("n_countries").alias("countries_with_groups"),
        F.col("avg_size").alias("avg_group_size"), F.col("total_size").cast("long").alias("total_memberships"),
        F.col("avg_rating").alias("avg_group_rating"),
        zero("total_events").alias("total_events"), zero("upcoming").alias("upcoming_events"),
        ratio(F.col("sum_att"), F.col("n_att")).alias("avg_attendees_per_event"),
        F.col("sum_att").cast("long").alias("total_attendees"), zero("paid").alias("paid_events"),
        ratio(F.col("sum_fee"), F.col("n_fee")).alias("avg_fee_amount"),
        run_time_column(run_time).alias("_gold_loaded_at"),
    )


# ------------------------------------------------------------------ topic trends

def topic_trends(
    topics: DataFrame, groups_topics: DataFrame, groups: DataFrame, fact: DataFrame,
    members_topics: DataFrame, run_time: Column | str, weighting: str = JOINED,
) -> DataFrame:
    """Per topic: groups carrying it, their cities, countries and sizes, their events and attendees,
    and members interested in it.

    ``total_groups`` counts the bridge's group ids, including groups missing
    from the current-state groups; the other group measures use known groups.
    """
    return topic_rows(topics, groups_topics, groups, group_event_measures(fact), members_topics, run_time, weighting)


def topic_rows(
    topics: DataFrame, groups_topics: DataFrame, groups: DataFrame, measures: DataFrame,
    members_topics: DataFrame, run_time, weighting: str = JOINED,
) -> DataFrame:
    """Topic trends from event measures per group."""
    wg = weighted_groups(groups, measures)
    bridge = groups_topics.select("topic_id", "group_id")
    tg = bridge.join(wg, "group_id", "left")
    sizes = group_size_measures(weighting)
    per_topic = tg.groupBy("topic_id").agg(
        F.count("group_id").alias("n_groups"),
        F.count_distinct("city_id").alias("n_cities"),
        F.count_distinct("country_code").alias("n_countries"),
        sizes["avg_size"].alias("avg_size"), sizes["total_size"].alias("total_size"),
        F.sum("n_events").alias("total_events"), F.sum("sum_att").alias("sum_att"), F.sum("n_att").alias("n_att"),
    )
    interested = members_topics.groupBy("topic_id").agg(F.count("member_id").alias("n_members"))
    j = topics.join(per_topic, "topic_id", "left").join(interested, "topic_id", "left")
    k = F.greatest(F.coalesce(F.col("n_members"), F.lit(0)), F.lit(1))
    if weighting == JOINED:
        total_members, total_att = F.col("total_size") * k, F.col("sum_att") * k
    else:
        total_members, total_att = F.col("total_size"), F.col("sum_att")
    return j.select(
        "topic_id", "topic_name", "url_key", "parent_topic_id",
        F.col("total_members").alias("topic_global_members"),
        zero("n_groups").alias("total_groups"), zero("n_cities").alias("cities_covered"),
        zero("n_countries").alias("countries_covered"),
        F.col("avg_size").alias("avg_group_size"), total_members.cast("long").alias("total_group_members"),
        zero("total_events").alias("total_events"),
        ratio(F.col("sum_att"), F.col("n_att")).alias("avg_event_attendees"),
        total_att.cast("long").alias("total_attendees"),
        zero("n_members").alias("members_interested"),
        run_time_column(run_time).alias("_gold_loaded_at"),
    )


# ------------------------------------------------------------------ member activity

MEMBER_GRAIN = ["member_id", "member_name", "city", "country_code", "member_status", "joined_at", "last_visited_at"]


def member_activity(members: DataFrame, members_topics: DataFrame, as_of: Column | str, run_time: Column | str) -> DataFrame:
    """Recency segment, group count and topic interests per member profile.

    The grain is the member's personal columns together with the membership's
    dates, so a member whose memberships differ has several rows.  Topic
    measures depend on the member id alone.
    """
    m = members.groupBy(*MEMBER_GRAIN).agg(F.count_distinct("group_id").alias("n_groups"))
    t = members_topics.groupBy("member_id").agg(
        F.count("topic_id").alias("n_topics"), C.sorted_distinct_list("topic_name").alias("topic_list")
    )
    days = C.days_since(F.col("last_visited_at"), as_of)
    return m.join(t, "member_id", "left").select(
        *MEMBER_GRAIN,
        days.alias("days_since_last_visit"),
        C.recency_segment(days).alias("activity_segment"),
        F.col("n_groups").cast("long").alias("total_groups"),
        zero("n_topics").alias("total_topics"),
        F.coalesce(F.col("topic_list"), F.lit("")).alias("topics_of_interest"),
        run_time_column(run_time).alias("_gold_loaded_at"),
    )


# ------------------------------------------------------------------ named jobs over a landed root

def gold_fact_events(spark: SparkSession, root: str) -> DataFrame:
    """The denormalised event fact over the current state of all landed batches."""
    return Layers(spark, root).fact()


def _perf(spark, root, weighting):
    L = Layers(spark, root)
    return group_performance(L.silver("groups"), L.fact(), L.silver("groups_topics"), L.run_time, weighting)


def gold_group_performance(spark: SparkSession, root: str) -> DataFrame:
    """Group performance with attendee totals multiplied by the group's topic count (joined weighting)."""
    return _perf(spark, root, JOINED)


def group_performance_entity(spark: SparkSession, root: str) -> DataFrame:
    """Group performance with each event's attendees counted once."""
    return _perf(spark, root, ENTITY)


def gold_venue_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per venue usage and ratings."""
    L = Layers(spark, root)
    return venue_stats(L.silver("venues"), L.fact(), L.run_time)


def _city(spark, root, weighting):
    L = Layers(spark, root)
    return city_stats(L.silver("cities"), L.silver("groups"), L.fact(), L.run_time, weighting)


def gold_city_stats(spark: SparkSession, root: str) -> DataFrame:
    """City stats with group sizes and ratings weighted by each group's event count (joined weighting)."""
    return _city(spark, root, JOINED)


def city_stats_entity(spark: SparkSession, root: str) -> DataFrame:
    """City stats with each group counted once."""
    return _city(spark, root, ENTITY)


def _cat(spark, root, weighting):
    L = Layers(spark, root)
    return category_summary(L.silver("categories"), L.silver("groups"), L.fact(), L.run_time, weighting)


def gold_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Category summary with joined weighting."""
    return _cat(spark, root, JOINED)


def category_summary_entity(spark: SparkSession, root: str) -> DataFrame:
    """Category summary with each group counted once."""
    return _cat(spark, root, ENTITY)


def _topic(spark, root, weighting):
    L = Layers(spark, root)
    return topic_trends(
        L.silver("topics"), L.silver("groups_topics"), L.silver("groups"), L.fact(),
        L.silver("members_topics"), L.run_time, weighting,
    )


def gold_topic_trends(spark: SparkSession, root: str) -> DataFrame:
    """Topic trends with joined weighting (totals multiplied by event and member fan-out)."""
    return _topic(spark, root, JOINED)


def topic_trends_entity(spark: SparkSession, root: str) -> DataFrame:
    """Topic trends with each group and event counted once."""
    return _topic(spark, root, ENTITY)


def gold_member_activity(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Member recency segments and interests, as of the date of the latest load unless given."""
    L = Layers(spark, root, as_of=as_of)
    return member_activity(L.silver("members"), L.silver("members_topics"), L.as_of, L.run_time)


def gold_tables(L: Layers) -> dict[str, DataFrame]:
    """All seven gold tables (joined weighting) over one set of layers, keyed by export name."""
    fact = L.fact()
    return {
        "fact_events": fact,
        "group_performance": group_performance(L.silver("groups"), fact, L.silver("groups_topics"), L.run_time),
        "venue_stats": venue_stats(L.silver("venues"), fact, L.run_time),
        "city_stats": city_stats(L.silver("cities"), L.silver("groups"), fact, L.run_time),
        "category_summary": category_summary(L.silver("categories"), L.silver("groups"), fact, L.run_time),
        "topic_trends": topic_trends(
            L.silver("topics"), L.silver("groups_topics"), L.silver("groups"), fact,
            L.silver("members_topics"), L.run_time,
        ),
        "member_activity": member_activity(L.silver("members"), L.silver("members_topics"), L.as_of, L.run_time),
    }
