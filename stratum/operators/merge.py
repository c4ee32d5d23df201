"""Upserts into current-state tables, expressed as DataFrame plans.

Plain Parquet has no ``MERGE``, so a merge is a pure function from the
stored state and the new rows to the next state.

The key observation: after a change-detecting merge the stored tracked
columns always equal the latest winning row (either they were updated to it or
they were already equal).  So applying any number of ordered batches to a
stored table needs no loop: line up, per key, the stored row and each batch's
winner by batch time, compare each with the one before (``lag``), and read the
final state off that history.  It is one shuffle by key for any number of
batches, and the history itself answers "what did batch N change".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.conform import BATCH, FILE

STORED = "_stored"
ORD = "_ord"
KIND = "_kind"  # INSERT, UPDATE, UNCHANGED, or STORED for the row already in the table
PREV = "_prev_"


def any_changed(cols: list[str], prev_prefix: str = PREV) -> Column:
    """Null-safe inequality of each column against its ``prev_prefix`` copy, ORed.

    Built as one SQL expression, which is much cheaper to construct than a
    tree of Column calls for tables with many columns.
    """
    if not cols:
        return F.lit(False)
    return F.expr(" OR ".join(f"NOT (`{c}` <=> `{prev_prefix}{c}`)" for c in cols))


def merge_history(
    winners: DataFrame,
    keys: list[str],
    compare: list[str],
    stored: DataFrame | None = None,
    keep_previous: list[str] | None = None,
) -> DataFrame:
    """Every version of every key, in order, with what its merge did.

    ``winners`` holds one row per key and ``_batch_at``.  ``stored`` (optional)
    holds the current table; its rows come first.  Output adds ``_ord`` (1 for
    the earliest version), ``_kind`` and ``_prev_<c>`` for ``keep_previous``
    columns (the stored value just before the merge).
    """
    versions = winners.withColumn(STORED, F.lit(False))
    if stored is not None:
        stored_rows = stored.withColumn(BATCH, F.lit(None).cast("timestamp_ntz")).withColumn(STORED, F.lit(True))
        if FILE in versions.columns and FILE not in stored_rows.columns:
            stored_rows = stored_rows.withColumn(FILE, F.lit(None).cast("string"))
        versions = stored_rows.unionByName(versions, allowMissingColumns=True)
    wanted = list(dict.fromkeys(compare + (keep_previous or [])))
    over = f"OVER (PARTITION BY {', '.join(f'`{k}`' for k in keys)} ORDER BY `{STORED}` DESC, `{BATCH}` ASC)"
    hist = versions.selectExpr(
        "*", f"row_number() {over} AS `{ORD}`", *[f"lag(`{c}`) {over} AS `{PREV}{c}`" for c in wanted]
    )
    kind = (
        F.when(F.col(STORED), F.lit("STORED"))
        .when(F.col(ORD) == 1, F.lit("INSERT"))
        .when(any_changed(compare), F.lit("UPDATE"))
        .otherwise(F.lit("UNCHANGED"))
    )
    return hist.withColumn(KIND, kind)


def state_from_history(
    hist: DataFrame,
    keys: list[str],
    columns: list[str],
    frozen: list[str],
    time_col: str = BATCH,
) -> DataFrame:
    """Final row per key from ``merge_history`` output.

    Changing columns come from the last version, frozen columns from the first;
    ``loaded_at`` is the first insert time and ``updated_at`` and
    ``_merge_action`` come from the last version that inserted or changed the
    row.  The aggregation reuses the history's partitioning, so it adds no
    shuffle.
    """
    changing = [c for c in columns if c not in keys and c not in frozen]
    touched = F.col(KIND).isin("STORED", "INSERT", "UPDATE")
    has_stored = "loaded_at" in hist.columns
    first_loaded = F.coalesce(F.col("loaded_at"), F.col(time_col)) if has_stored else F.col(time_col)
    touch_time = F.when(F.col(KIND) == "STORED", F.col("updated_at")).otherwise(F.col(time_col)) if has_stored else F.col(time_col)
    touch_action = F.when(F.col(KIND) == "STORED", F.col("_merge_action")).otherwise(F.col(KIND)) if has_stored else F.col(KIND)
    aggs = []
    if changing:
        aggs.append(F.max_by(F.struct(*changing), F.col(ORD)).alias("_last"))
    if frozen:
        aggs.append(F.min_by(F.struct(*frozen), F.col(ORD)).alias("_first"))
    aggs += [
        F.min_by(first_loaded, F.col(ORD)).alias("loaded_at"),
        F.max_by(F.struct(touch_time.alias("t"), touch_action.alias("a")), F.when(touched, F.col(ORD))).alias("_touch"),
    ]
    out = hist.groupBy(*keys).agg(*aggs)
    select = []
    for c in columns:
        if c in keys:
            select.append(F.col(c))
        elif c in frozen:
            select.append(F.col("_first")[c].alias(c))
        else:
            select.append(F.col("_last")[c].alias(c))
    select += [F.col("loaded_at"), F.col("_touch.t").alias("updated_at"), F.col("_touch.a").alias("_merge_action")]
    return out.select(*select)


def insert_only_state(winners: DataFrame, keys: list[str], columns: list[str], stored: DataFrame | None = None) -> DataFrame:
    """Bridge merge: each key keeps the row of the batch that first sent it; nothing is updated."""
    versions = winners.select(*columns, F.col(BATCH).alias("loaded_at"), F.lit("INSERT").alias("_merge_action"),
                              F.lit(1).alias("_pri"))
    if stored is not None:
        versions = stored.select(*columns, "loaded_at", "_merge_action", F.lit(0).alias("_pri")).unionByName(versions)
    first = F.min_by(F.struct(*[c for c in columns if c not in keys], "loaded_at", "_merge_action"),
                     F.struct(F.col("_pri"), F.col("loaded_at")))
    return versions.groupBy(*keys).agg(first.alias("_r")).select(
        *keys, *[F.col("_r")[c].alias(c) for c in columns if c not in keys],
        F.col("_r.loaded_at").alias("loaded_at"), F.col("_r._merge_action").alias("_merge_action"),
    )
