"""Publishing rebuilt marts run after run without keeping every old copy.

A copy is superseded once the next one is published.  It stays for a grace time,
so that readers who started on it can finish, and is then deleted.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.feeds import FEEDS
from stratum.plans.gold import Layers, category_rows, city_rows, fact_events, group_event_measures, member_activity, topic_rows
from stratum.plans.publish import publish_snapshot, version_name
from stratum.session import at_once, scratch_path, stored
from stratum.storage.current_state import CurrentState, batch_slots, landed_at
from stratum.storage.event_totals import MEASURED

#: Marts that every run rebuilds as a whole.
REBUILT_MARTS = ("city_stats", "category_summary", "topic_trends", "member_activity")


class MartPublisher:
    """Publishes tables under ``root`` and deletes the copies that it replaced.

    It deletes only folders that it wrote itself, and never a table's newest copy.
    """

    def __init__(self, spark: SparkSession, root: str, grace: timedelta = timedelta(0)):
        self.spark, self.root, self.grace = spark, root.rstrip("/"), grace
        self.copies: dict[str, list[tuple[datetime, str]]] = {}

    def publish(self, name: str, table: DataFrame, run_time: datetime) -> None:
        """Swap in a new copy; if its build fails, readers keep the old one and nothing is recorded."""
        version = version_name()
        publish_snapshot(self.spark, table, self.root, name, version)
        self.copies.setdefault(name, []).append((run_time, f"{self.root}/{name}/{version}"))

    def clean_up(self, now: datetime) -> None:
        """Delete every copy that was superseded the grace time or longer ago."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name, copies in self.copies.items():
            left = []
            for copy, later in zip(copies, [*copies[1:], None]):
                if later is None or later[0] + self.grace > now:
                    left.append(copy)
                else:
                    path = hadoop(copy[1])
                    path.getFileSystem(conf).delete(path, True)
            self.copies[name] = left

    def report(self) -> DataFrame:
        """One row per table and copy left: when it was published, whether readers see it, and its rows."""
        rows = [
            (name, run_time, path == copies[-1][1], self.spark.read.parquet(path).count())
            for name, copies in self.copies.items() for run_time, path in copies
        ]
        return self.spark.createDataFrame(rows, "table_name string, published_at timestamp_ntz, is_current boolean, rows long")


def rebuilt_marts(L: Layers) -> dict[str, DataFrame]:
    """The marts over one set of layers, from the few event columns that they sum up."""
    nothing = F.lit(False)  # these columns of the fact need neither groups nor venues
    fact = fact_events(L.silver("events"), L.silver("groups").where(nothing), L.silver("venues").where(nothing), L.run_time)
    events = stored(fact.select("event_id", "group_id", "venue_id", *MEASURED), "measured-events")
    measures, groups = stored(group_event_measures(events), "group-measures"), L.silver("groups")
    return {
        "city_stats": city_rows(L.silver("cities"), groups, measures, events, L.run_time),
        "category_summary": category_rows(L.silver("categories"), groups, measures, L.run_time),
        "topic_trends": topic_rows(L.silver("topics"), L.silver("groups_topics"), groups, measures, L.silver("members_topics"), L.run_time),
        "member_activity": member_activity(L.silver("members"), L.silver("members_topics"), L.as_of, L.run_time),
    }


def publish_marts_by_slot(spark: SparkSession, root: str, grace_minutes: int = 0, publish_root: str | None = None) -> DataFrame:
    """Rebuild and publish the marts after each load slot, dropping superseded copies; returns the copies left.

    Each slot's rows are merged into the stored current state of the slot before.
    Without ``publish_root`` a fresh folder under the session's checkpoint folder is used.
    """
    publisher = MartPublisher(spark, publish_root or scratch_path(spark, "published"), timedelta(minutes=grace_minutes))
    state = CurrentState(spark, scratch_path(spark, "current-state"))
    for slot, times in batch_slots(spark, root):
        at_once({n: lambda n=n, ts=ts: [state.merge_batch(n, landed_at(spark, root, n, t), t.isoformat()) for t in ts]
                 for n, ts in times.items()})
        tables = rebuilt_marts(Layers(spark, root, run_time=f"{slot:%Y-%m-%d %H:%M:%S}", states={n: state.read(n) for n in FEEDS}))
        for name in REBUILT_MARTS:
            publisher.publish(name, tables[name], slot)
        publisher.clean_up(slot)
    return publisher.report()
