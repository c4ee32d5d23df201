"""Reading input tables and keeping intermediate ones in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.session import scratch_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back: later uses survive lost executors and see the same rows."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text_ids(df: DataFrame, name: str = "doc_id") -> DataFrame:
    """``df`` with its ids as text, as pandas would round whole numbers in a column that also holds nulls."""
    return df.withColumn(name, F.col(name).cast("string"))


def with_number_ids(df: DataFrame, name: str = "doc_id") -> DataFrame:
    return df.withColumn(name, F.col(name).cast("long"))


def balanced_sample(labelled: DataFrame, label: str, rows: int, parts: int = 8) -> DataFrame:
    """At most ``rows`` rows of doc_id and ``label``, as many of each label as there are, always the same ones.

    Each label is ranked in ``parts`` parts, and tasks drop rows beyond the limit
    before they send any, so a frequent label is no bottleneck.
    """
    order = F.xxhash64("doc_id")
    turn = F.row_number().over(Window.partitionBy(label, "part").orderBy(order, "doc_id"))
    ranked = labelled.select("doc_id", label).withColumn("part", F.pmod(order, F.lit(parts))).withColumn("turn", turn)
    return ranked.where(F.col("turn") <= -(-rows // parts)).orderBy("turn", "part", F.desc(label)).limit(rows).select("doc_id", label)
