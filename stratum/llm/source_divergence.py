"""How far the word use of each source departs from that of other sources in its language.

Terms are counted by single-pass in-memory indexing.  A task collects postings in a
dictionary until it holds ``block_terms`` of them, then sends them off sorted by term and starts a new block.
Blocks go to hash shards, where Spark merges the sorted runs, and one pass over a shard
adds up each term's frequencies in bounded memory.

Two sources are compared over all kept terms of the language, though most terms occur in neither.  The sum
over terms that at most one of the two uses follows from how many terms a source has of each
frequency.  Only terms that both use need a correction, and these stream from the shards.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.tables import read_table, stored

#: A term: any run of letters A to Z and of characters beyond ASCII.
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UNIT = 1_000_000_000
RUN = "lang string, term string, docs long, sources array<string>, counts array<long>"


def postings(documents: DataFrame, block_terms: int = 500_000) -> DataFrame:
    """lang, term, docs (documents that hold the term) and the sources that use it with their counts, one row per block and term."""

    def spill(uses: dict, held: dict) -> Iterator[pa.RecordBatch]:
        """The block sorted by term."""
        for lang, sources in uses.items():
            terms = sorted(held[lang])
            place = dict(zip(terms, range(len(terms))))
            at = np.fromiter(chain.from_iterable(map(place.__getitem__, c) for c in sources.values()), np.int64)
            n = np.fromiter(chain.from_iterable(c.values() for c in sources.values()), np.int64, len(at))
            who = np.repeat(np.arange(len(sources)), [len(c) for c in sources.values()])
            docs = np.fromiter(map(held[lang].__getitem__, terms), np.int64, len(terms))
            yield run_of(pa.repeat(lang, len(terms)), pa.array(terms, pa.string()), docs, at, pa.array(list(sources), pa.string()), who, n)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, held, size = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter), 0
        for b in batches:
            for text, lang, source in zip(*(b[c].to_pylist() for c in ("text", "lang", "source"))):
                found, own = TERM.findall(text.encode().lower().decode()), uses[lang][source]  # bytes: only A-Z change
                size -= len(own)
                own.update(found)
                size += len(own)
                held[lang].update(set(found))
                if size >= block_terms:
                    yield from spill(uses, held)
                    uses.clear()
                    held.clear()
                    size = 0
        yield from spill(uses, held)

    filled = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return filled.mapInArrow(each, RUN)


def run_of(lang: pa.Array, term: pa.Array, docs: np.ndarray, at: np.ndarray, names: pa.Array, who: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Rows of ``RUN`` from uses in any order: source ``names[who]`` uses the term of row ``at`` ``n`` times."""
    order = np.argsort(at, kind="stable")
    ends = pa.array(np.append(0, np.bincount(at, minlength=len(term)).cumsum()), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, values) for values in (names.take(pa.array(who[order])), pa.array(n[order]))]
    return pa.RecordBatch.from_arrays([lang, term, pa.array(docs), *lists], ["lang", "term", "docs", "sources", "counts"])


def added_up(runs: pa.RecordBatch) -> pa.RecordBatch:
    """One row per term of ``runs``, which are sorted by language and term."""
    lang, term = runs["lang"], runs["term"]
    new = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.append(True, new))
    group = np.append(0, new.cumsum())
    names = pc.list_flatten(runs["sources"]).dictionary_encode()
    width = max(1, len(names.dictionary))
    use = group[pc.list_parent_indices(runs["sources"]).to_numpy()] * width + names.indices.to_numpy()
    uses, place = np.unique(use, return_inverse=True)
    n = np.zeros(len(uses), np.int64)
    np.add.at(n, place, pc.list_flatten(runs["counts"]).to_numpy())
    docs = np.add.reduceat(runs["docs"].to_numpy(), first)
    return run_of(lang.take(pa.array(first)), term.take(pa.array(first)), docs, uses // width, names.dictionary, uses % width, n)


def frequencies(runs: DataFrame, least_documents: int) -> DataFrame:
    """One row per kept term of a language: the sources that use it and how often, merged from sorted runs."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the term that may go on in the next batch
        for b in batches:
            if not len(b):
                continue
            terms = added_up(b if last is None else pa.concat_batches([last, b.cast(last.schema)]))
            yield terms[:-1]
            last = terms[-1:]
        if last is not None:
            yield last

    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return merged.mapInArrow(merge, RUN).where(F.col("docs") >= least_documents).drop("docs")


def share(count, total, terms):
    """Smoothed share of a term in billionths, at least 1; divided in steps, as frequent terms would overflow."""
    whole = total + terms
    out, rest = (count + 1) // whole, (count + 1) % whole
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // whole, rest * 1000 % whole
    return 1 + out


def excess(p, q):
    """Squared difference of two shares, relative to the second."""
    return (p - q) * (p - q) // q


def source_divergence(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the term frequencies of every (lang, source) group of ``documents``.

    Takes text, lang and source; other columns are ignored.  Null values count as empty text, and repeated rows as often
    as they occur.  A language keeps the terms that at least ``least_documents`` of its documents hold.  Part ``pair``
    gives the divergence from each other source of the language (0 if no term is kept), part ``term`` the up to ``top_terms`` terms that the
    group uses most above the language as a whole.  An empty table gives no rows.

    The number of groups must be small enough to broadcast some rows for each; the result has a row for each pair of them.
    """
    spark = documents.sparkSession
    terms = stored(frequencies(postings(documents), least_documents), "term-frequencies")
    each = terms.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("use"))
    each = each.select("lang", "term", F.col("use.sources").alias("source"), F.col("use.counts").alias("n"))
    groups = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    kept = {r["lang"]: r["v"] for r in terms.groupBy("lang").agg(F.count("*").alias("v")).collect()}
    histogram: dict[tuple[str, str], list] = {}  # (how often, how many terms) of each group
    for r in each.groupBy("lang", "source", "n").agg(F.count("*").alias("terms")).collect():
        histogram.setdefault((r["lang"], r["source"]), []).append((r["n"], r["terms"]))
    about: dict[str, dict[str, int]] = {}
    for lang, source in sorted(map(tuple, groups.collect())):
        about.setdefault(lang, {})[source] = sum(n * t for n, t in histogram.get((lang, source), ()))
    shared = spark.sparkContext.broadcast((kept, about, histogram))

    def pairs_alone(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Divergence of each group from the others as if no term was common to both."""
        kept, about, histogram = shared.value
        for b in batches:
            for lang, source in zip(b["lang"], b["source"]):
                v = kept.get(lang, 0)
                others = [o for o in about[lang] if o != source]
                values = []
                for other in others if v else ():
                    n, m = about[lang][source], about[lang][other]
                    p0, q0 = share(0, n, v), share(0, m, v)
                    none = excess(p0, q0)
                    values.append(v * none
                                  + sum(t * (excess(share(c, n, v), q0) - none) for c, t in histogram.get((lang, source), ()))
                                  + sum(t * (excess(p0, share(c, m, v)) - none) for c, t in histogram.get((lang, other), ())))
                yield pd.DataFrame({"lang": lang, "source": source, "item": others, "value": list(map(str, values or [0] * len(others)))})

    def pairs_common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What terms that both groups use add to that."""
        kept, about, _ = shared.value
        names = {lang: np.array(list(sources), object) for lang, sources in about.items()}
        place = {lang: {s: i for i, s in enumerate(sources)} for lang, sources in about.items()}
        totals = {lang: np.array(list(sources.values()), np.int64) for lang, sources in about.items()}
        for b in batches:
            for lang, rows in b.groupby("lang", sort=False):
                n, v, width = totals[lang], kept[lang], len(totals[lang])
                sums: dict[int, int] = {}
                who = np.fromiter(map(place[lang].__getitem__, chain.from_iterable(rows["sources"])), np.int64)
                share_used, share_unused = share(np.concatenate(rows["counts"].tolist()), n[who], v), share(0, n, v)
                size = rows["sources"].map(len).to_numpy()
                start, pairs = size.cumsum() - size, (size**2).cumsum()
                at = 0
                while at < len(size):  # about four million pairs at a time
                    upto = max(at + 1, int(np.searchsorted(pairs, (pairs[at - 1] if at else 0) + (1 << 22), "right")))
                    partners = np.repeat(size[at:upto], size[at:upto])
                    one = np.repeat(start[at] + np.arange(len(partners)), partners)
                    other = np.arange(len(one)) - np.repeat(partners.cumsum() - partners, partners) + np.repeat(np.repeat(start[at:upto], size[at:upto]), partners)
                    apart = who[one] != who[other]
                    one, other = one[apart], other[apart]
                    g, h = who[one], who[other]
                    p, q, p0, q0 = share_used[one], share_used[other], share_unused[g], share_unused[h]
                    change = excess(p, q) - excess(p, q0) - excess(p0, q) + excess(p0, q0)
                    codes, inverse = np.unique(g * width + h, return_inverse=True)
                    total = np.zeros(len(codes), np.int64)
                    np.add.at(total, inverse, change)
                    for code, value in zip(codes.tolist(), total.tolist()):
                        sums[code] = sums.get(code, 0) + value
                    at = upto
                if sums:
                    code = np.array(list(sums))
                    yield pd.DataFrame({"lang": lang, "source": names[lang][code // width], "item": names[lang][code % width], "value": list(map(str, sums.values()))})

    schema = "lang string, source string, item string, value string"
    listed = spark.createDataFrame([(lang, s) for lang, sources in about.items() for s in sources], "lang string, source string")
    parts = listed.repartition("lang", "source").mapInPandas(pairs_alone, schema).union(terms.mapInPandas(pairs_common, schema))
    value = F.sum(F.col("value").cast("decimal(38,0)")).cast("long").alias("value")
    pairs = parts.groupBy("lang", "source", "item").agg(value).withColumn("part", F.lit("pair"))

    sizes = [(lang, s, n, sum(sources.values()), kept.get(lang, 0)) for lang, sources in about.items() for s, n in sources.items()]
    sizes = spark.createDataFrame(sizes, "lang string, source string, own long, whole long, kept long")
    whole = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("all")
    use = terms.select("lang", "term", whole, F.explode(F.arrays_zip("sources", "counts")).alias("use"))
    use = use.select("lang", F.col("term").alias("item"), "all", F.col("use.sources").alias("source"), F.col("use.counts").alias("n")).join(F.broadcast(sizes), ["lang", "source"])

    def share_of(count: str, total: str) -> Column:
        return F.expr(f"1L + ({UNIT}BD * ({count} + 1)) DIV ({total} + kept)")

    above = use.withColumn("p", share_of("n", "own")).withColumn("q", share_of("all", "whole")).where("p > q")
    above = above.select("lang", "source", "item", F.expr("(p - q) * (p - q) DIV q").alias("value"), F.lit("term").alias("part"))
    group = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(group)
    top = above.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(top).select("lang", "source", "part", "item", "value", "rank")


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of every source of ``documents`` within its language."""
    return source_divergence(read_table(spark, root, "documents"))
