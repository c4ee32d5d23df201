"""Typing, validation and per-batch dedup of landed rows.

``conform`` turns raw text rows into typed rows in one projection, keeping the
batch time, the source file and the ranking values computed from the raw text.
``reject_reason`` names the first failed check; ``best_per_batch`` keeps one
row per key and batch.  The dedup is a ``row_number() == 1`` window, which
Spark plans with a partial group limit before the shuffle, so a key repeated
millions of times in one batch is cut down on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.feeds import LOADED_AT, SOURCE_FILE, Feed

BATCH = "_batch_at"
FILE = "_source_file"
RANK = "_rank"
REASON = "_reason"


def rank_columns(feed: Feed) -> list[str]:
    return [f"{RANK}{i}" for i in range(len(feed.rank()))]


def conform(raw: DataFrame, feed: Feed) -> DataFrame:
    """Typed columns of ``feed`` plus ``_batch_at``, ``_source_file`` and ranking values."""
    rules = feed.rules()
    cols = [expr.alias(name) for name, expr in rules.items()]
    cols += [expr.alias(f"{RANK}{i}") for i, (expr, _desc) in enumerate(feed.rank())]
    cols += [F.col(LOADED_AT).alias(BATCH), F.col(SOURCE_FILE).alias(FILE)]
    return raw.select(*cols)


def reject_reason(feed: Feed) -> Column:
    """``'key'`` if a key is NULL, ``'required'`` if a required value is missing, else NULL."""
    key_missing = None
    for k in feed.keys:
        cond = F.col(k).isNull()
        key_missing = cond if key_missing is None else key_missing | cond
    required_missing = F.lit(False)
    for c in feed.required:
        required_missing = required_missing | F.col(c).isNull()
    for check in feed.extra_checks():
        required_missing = required_missing | ~F.coalesce(check, F.lit(False))
    return F.when(key_missing, F.lit("key")).when(required_missing, F.lit("required"))


def split_valid(typed: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``_reason``) of a conformed frame."""
    tagged = typed.withColumn(REASON, reject_reason(feed))
    valid = tagged.where(F.col(REASON).isNull()).drop(REASON)
    rejects = tagged.where(F.col(REASON).isNotNull())
    return valid, rejects


def dedup_order(feed: Feed) -> list[Column]:
    """Best row first: the feed's ranking, then every typed column ascending, NULL last.

    The trailing columns make the winner deterministic when rival rows tie on
    the ranking, so reruns and different partitionings pick the same row.
    """
    order = []
    for name, (_expr, desc) in zip(rank_columns(feed), feed.rank()):
        order.append(F.col(name).desc_nulls_last() if desc else F.col(name).asc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in feed.typed_columns if c not in feed.keys]
    return order


def best_per_batch(valid: DataFrame, feed: Feed, one_batch: bool = False) -> DataFrame:
    """One winning row per key and batch (``row_number() == 1``).

    With ``one_batch`` all rows are of the same batch; the result is then dealt out by key, as a merge needs it.
    """
    w = Window.partitionBy(*feed.keys, *([] if one_batch else [BATCH])).orderBy(*dedup_order(feed))
    return (
        valid.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn", *rank_columns(feed))
    )
