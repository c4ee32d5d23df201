"""Reading landed (bronze) feed tables.

A landed table is Parquet at ``<root>/raw_<feed>.parquet``: either a single
file or a folder written one partition per load batch.  Only the feed's
payload and lineage columns are selected, so partition columns and any extra
columns never leak into later steps, and Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stratum.feeds import LINEAGE, LOADED_AT, SOURCE_FILE, Feed, feed


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/raw_{name.removeprefix('raw_')}.parquet"


def raw_schema(f: Feed) -> T.StructType:
    """All payload columns as nullable text, then the two lineage columns."""
    fields = [T.StructField(c, T.StringType(), True) for c in f.raw_columns]
    fields += [T.StructField(LOADED_AT, T.TimestampNTZType(), False), T.StructField(SOURCE_FILE, T.StringType(), False)]
    return T.StructType(fields)


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed rows of one feed: payload columns in file order plus lineage."""
    f = feed(name)
    return spark.read.parquet(raw_path(root, f.name)).select(*f.raw_columns, *LINEAGE)
