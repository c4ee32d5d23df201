"""Taking wrongly delivered files back out of the tables, as if they had never landed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.feeds import FEEDS, SOURCE_FILE, Feed, feed
from stratum.operators.merge import PREV, any_changed
from stratum.plans.gold import Layers, gold_tables
from stratum.plans.publish import export_gold
from stratum.plans.silver import apply_batches
from stratum.session import at_once, scratch_path, stored
from stratum.sources.raw import raw_path, read_feed

#: Columns that tell when and how a row was merged, not what it says.
BOOKKEEPING = ("row_hash", "loaded_at", "updated_at", "_merge_action")


def without_files(spark: SparkSession, root: str, withdrawn: Column, target: str) -> None:
    """Write the raw tables of ``root`` to ``target`` without the rows of files for which ``withdrawn`` is true."""
    for name in FEEDS:
        read_feed(spark, root, name).where(~withdrawn).write.parquet(raw_path(target, name))


def rows_of_touched_keys(raw: DataFrame, f: Feed, withdrawn: Column) -> DataFrame:
    """All landed rows of the keys that have a row in the withdrawn files: no other key's state can change."""
    rules = f.rules()
    touched = raw.where(withdrawn).select(*[rules[k].alias(f"_key_{k}") for k in f.keys]).distinct()
    keyed = raw.select("*", *[rules[k].alias(f"_key_{k}") for k in f.keys])
    return keyed.join(touched, touched.columns, "left_semi").select(*raw.columns)


def state_changes(before: DataFrame, after: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Keys of ``before`` that ``after`` lacks (``removed``) or holds with other values (``changed``)."""
    compare = [c for c in before.columns if c not in keys and c not in BOOKKEEPING]
    left = after.select(*keys, *[F.col(c).alias(PREV + c) for c in compare], F.lit(True).alias("_left"))
    effect = F.when(F.col("_left").isNull(), "removed").when(any_changed(compare), "changed")
    key_text = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
    return before.join(left, list(keys), "left").select(key_text.alias("key_text"), effect.alias("effect")).where("effect is not null")


def withdraw_files(spark: SparkSession, root: str, path_part: str = "_20250602_0645_", target_root: str | None = None) -> DataFrame:
    """Withdraw all landed files whose path contains ``path_part``; returns the current-state rows this changes.

    Corrected raw tables and the exports of the gold tables built from them are
    written to ``target_root`` (by default a fresh folder under the session's
    checkpoint folder); ``root`` stays as it is.  Every remaining batch keeps its own load
    time.  Paths that never landed change nothing.
    """
    target = (target_root or scratch_path(spark, "withdrawn")).rstrip("/")
    withdrawn = F.col(SOURCE_FILE).contains(path_part)
    without_files(spark, root, withdrawn, target)
    after = Layers(spark, target)
    # All are stored first, so that the fact reads the corrected events too.
    at_once({n: lambda n=n: after.silver(n) for n in FEEDS})
    export_gold(spark, gold_tables(after), f"{target}/export")

    def changes(name: str) -> DataFrame:
        f = feed(name)
        rows = stored(rows_of_touched_keys(read_feed(spark, root, name), f, withdrawn), f"touched-{name}")
        found = state_changes(apply_batches(rows, f), apply_batches(rows.where(~withdrawn), f), f.keys)
        return found.select(F.lit(name).alias("feed"), "key_text", "effect")

    return reduce(DataFrame.unionByName, at_once({n: lambda n=n: changes(n) for n in FEEDS}).values())
