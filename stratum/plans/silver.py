"""Current-state (silver) tables built from landed feeds.

Each load batch is applied in ``_loaded_at`` order, at that batch's time:
rows are typed, invalid rows dropped, one row per key kept per batch, and the
winners merged by change.  ``silver_state`` replays every pending batch in a
single plan (see ``stratum.operators.merge``); ``apply_batches`` does the same
on top of an already stored table, which is how an incremental run works.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.feeds import FEEDS, Feed, feed
from stratum.functions.columns import row_fingerprint
from stratum.operators.conform import BATCH, FILE, REASON, best_per_batch, conform, reject_reason, split_valid
from stratum.operators.merge import KIND, insert_only_state, merge_history, state_from_history
from stratum.sources.raw import read_feed


@dataclass
class SilverRun:
    """Intermediate frames of one silver load, shared by the reports built on it."""

    feed: Feed
    typed: DataFrame
    valid: DataFrame
    rejects: DataFrame
    winners: DataFrame

    def history(self, stored: DataFrame | None = None, keep_previous: list[str] | None = None) -> DataFrame:
        f = self.feed
        compare = [] if f.bridge else f.tracked
        return merge_history(self.winners, list(f.keys), compare, stored=stored, keep_previous=keep_previous)


def prepare(raw: DataFrame, f: Feed) -> SilverRun:
    typed = conform(raw, f)
    valid, rejects = split_valid(typed, f)
    winners = best_per_batch(valid, f)
    return SilverRun(f, typed, valid, rejects, winners)


def output_columns(f: Feed) -> list[str]:
    if f.bridge:
        return f.typed_columns + ["loaded_at", "_merge_action"]
    return f.typed_columns + ["row_hash", "loaded_at", "updated_at", "_merge_action"]


def with_fingerprint(rows: DataFrame, f: Feed) -> DataFrame:
    """Add ``row_hash`` over the columns that a merge compares."""
    types = {fld.name: fld.dataType for fld in rows.schema.fields}
    return rows.withColumn(
        "row_hash", row_fingerprint(*[F.col(c) for c in f.tracked], types=[types[c] for c in f.tracked])
    )


def finish(state: DataFrame, f: Feed) -> DataFrame:
    """Add the row fingerprint and put columns in table order."""
    return (state if f.bridge else with_fingerprint(state, f)).select(*output_columns(f))


def split_by_keys(stored: DataFrame, keys_df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(stored rows whose key is in ``keys_df``, stored rows that are not); Spark picks the join from measured sizes."""
    touched = keys_df.select(*keys).distinct()
    return stored.join(touched, keys, "left_semi"), stored.join(touched, keys, "left_anti")


def apply_batches(raw: DataFrame, f: Feed, stored: DataFrame | None = None) -> DataFrame:
    """Next state of ``f``'s current-state table after merging every batch in ``raw``, in time order.

    With a stored table, only stored rows whose key appears in the new
    batches go through the merge shuffle; the rest pass through unchanged.
    """
    run = prepare(raw, f)
    untouched = None
    if stored is not None:
        stored, untouched = split_by_keys(stored, run.winners, list(f.keys))
    state = _merge(run, f, stored)
    if untouched is not None:
        state = state.unionByName(untouched.select(*state.columns))
    return state


def _merge(run: SilverRun, f: Feed, stored: DataFrame | None) -> DataFrame:
    if f.bridge:
        cols = f.typed_columns
        state = insert_only_state(
            run.winners.select(*cols, BATCH), list(f.keys), cols,
            stored=None if stored is None else stored.select(*cols, "loaded_at", "_merge_action"),
        )
        return finish(state, f)
    stored_typed = None
    if stored is not None:
        stored_typed = stored.select(*f.typed_columns, "loaded_at", "updated_at", "_merge_action")
    hist = merge_history(run.winners.drop(FILE), list(f.keys), f.tracked, stored=stored_typed)
    state = state_from_history(hist, list(f.keys), f.typed_columns, list(f.frozen))
    return finish(state, f)


def silver_state(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Current-state table of one feed after all landed batches, from an empty start."""
    f = feed(name)
    return apply_batches(read_feed(spark, root, f.name), f)


def silver_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories: trimmed names; per batch the alphabetically first name wins."""
    return silver_state(spark, root, "categories")


def silver_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities: country and coordinates frozen at first insert; per batch the most members wins."""
    return silver_state(spark, root, "cities")


def silver_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topics: url key frozen; per batch the most followed version wins."""
    return silver_state(spark, root, "topics")


def silver_venues(spark: SparkSession, root: str) -> DataFrame:
    """Venues: per batch the highest rated version wins; every column may change."""
    return silver_state(spark, root, "venues")


def silver_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups: creation time frozen; per batch the latest created version wins."""
    return silver_state(spark, root, "groups")


def silver_events(spark: SparkSession, root: str) -> DataFrame:
    """Events: group, duration and creation frozen; per batch the most yes-RSVPs wins."""
    return silver_state(spark, root, "events")


def silver_members(spark: SparkSession, root: str) -> DataFrame:
    """Memberships keyed by member and group; per batch the latest visit wins, later batches always win."""
    return silver_state(spark, root, "members")


def silver_groups_topics(spark: SparkSession, root: str) -> DataFrame:
    """Group-topic pairs, inserted once and never updated."""
    return silver_state(spark, root, "groups_topics")


def silver_members_topics(spark: SparkSession, root: str) -> DataFrame:
    """Member-topic pairs, inserted once and never updated."""
    return silver_state(spark, root, "members_topics")


def all_silver(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Lazy current-state frames of all nine feeds."""
    return {name: silver_state(spark, root, name) for name in FEEDS}


# ------------------------------------------------------------------ reports on silver loads

def silver_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row a current-state load drops, with the first failed check (``key`` or ``required``).

    Repeated rows each appear; rows that only lose the per-batch ranking are not rejects.
    """
    out = None
    for f in FEEDS.values():
        raw = read_feed(spark, root, f.name)
        typed = raw.select(*[e.alias(n) for n, e in f.rules().items()],
                           F.col(f.raw_columns[0]).alias("raw_key"),
                           F.col("_loaded_at").alias("batch_at"), F.col("_source_file").alias("source_file"))
        _valid, rej = split_valid(typed, f)
        part = rej.select(F.lit(f.name).alias("feed"), "batch_at", "source_file",
                          F.col(REASON).alias("reason"), "raw_key")
        out = part if out is None else out.unionByName(part)
    return out


def silver_merge_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and batch: rows rejected, superseded within the batch, inserted, updated and unchanged.

    The five counts add up to the batch's landed rows.  Landed, rejected and
    valid rows are counted in one pass; merge outcomes come from the history.
    """
    out = None
    for f in FEEDS.values():
        run = prepare(read_feed(spark, root, f.name), f)
        counts = run.typed.withColumn(REASON, reject_reason(f)).groupBy(F.col(BATCH).alias("batch_at")).agg(
            F.count_if(F.col(REASON).isNotNull()).alias("rejected"),
            F.count_if(F.col(REASON).isNull()).alias("_valid"),
        )
        kinds = run.history().groupBy(F.col(BATCH).alias("batch_at")).agg(
            F.count(F.lit(1)).alias("_winners"),
            F.count_if(F.col(KIND) == "INSERT").alias("inserted"),
            F.count_if(F.col(KIND) == "UPDATE").alias("updated"),
            F.count_if(F.col(KIND) == "UNCHANGED").alias("unchanged"),
        )
        part = counts.join(kinds, "batch_at", "left").select(
            F.lit(f.name).alias("feed"), "batch_at", "rejected",
            (F.col("_valid") - F.coalesce("_winners", F.lit(0))).alias("superseded"),
            F.coalesce("inserted", F.lit(0)).alias("inserted"),
            F.coalesce("updated", F.lit(0)).alias("updated"),
            F.coalesce("unchanged", F.lit(0)).alias("unchanged"),
        )
        out = part if out is None else out.unionByName(part)
    return out
