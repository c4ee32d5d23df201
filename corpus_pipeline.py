"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, written and read again as
Parquet, so a failed run can go on from the last finished stage's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import decontamination, language, packing, repeated_text, simhash
from stratum.llm.tables import read_table, stored


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Every distinct row once, with a doc_id that no other row has: the stages join their decisions on it.

    Of different rows with one doc_id, one keeps it.  The others and rows without a
    doc_id get one from 2**62 on, made from their content, so it is the same in each run.
    """
    row, keeps = unused(docs, "_row"), unused(docs, "_keeps")
    many = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = docs.where("doc_id is not null").join(many, "doc_id", "left_anti")
    unclear = docs.join(many, "doc_id", "left_semi").unionByName(docs.where("doc_id is null")).distinct().withColumn(row, F.xxhash64(*docs.columns))
    first = unclear.where("doc_id is not null").groupBy("doc_id").agg(F.min(row).alias(row)).withColumn(keeps, F.lit(True))
    new = F.col(row).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    named = unclear.join(first, ["doc_id", row], "left").withColumn("doc_id", F.when(F.col(keeps), F.col("doc_id")).otherwise(new))
    return single.select(*docs.columns).unionByName(named.select(*docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough certainty, each under an id of its own."""
    docs = stored(with_own_ids(docs), "documents")
    judged = language.detect_languages(docs, language.fit_languages(docs))
    return keep(docs, judged.where("accepted").select("doc_id"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    groups = simhash.near_duplicates(docs, width=4, max_bits=4)
    return keep(docs, groups.where("doc_id = component_id").select("doc_id"))


def new_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has too.  Bytes of a character that a cut went through go as well."""
    cut_id, cut_text = unused(docs, "_doc_id"), unused(docs, "_text")
    cut = repeated_text.without_repeats(docs).where(F.size("spans") > 0)
    left = F.replace(F.expr("make_valid_utf8(cast(kept as string))"), F.lit("�"), F.lit(""))
    changed = cut.select(F.col("doc_id").alias(cut_id), left.alias(cut_text)).dropDuplicates([cut_id])
    text = F.when(F.col(cut_text).isNotNull(), F.col(cut_text)).otherwise(F.col("text"))
    joined = docs.join(changed, F.col("doc_id") == F.col(cut_id), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = decontamination.leaked_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all remaining tokens in sequences of 2048."""
    return packing.pack_texts(docs, size=2048)


def keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.distinct(), "doc_id", "left_semi").select(*docs.columns)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_text),
    ("benchmark leaks", no_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the pieces with their sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
