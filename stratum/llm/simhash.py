"""Near-duplicate groups from 64-bit SimHash fingerprints.

A fingerprint is embedded as its number of set bits in each of 32 two-bit
segments.  The Manhattan distance between two such count vectors never exceeds
the number of differing bits, so it can rule pairs out before the exact
comparison.  Counts are kept in unary (0, 01, 11), which makes that distance the
number of differing bits of two codes.

The 32 counts are dealt into ``max_bits + EQUAL`` groups.  If at most ``max_bits``
counts differ, at least ``EQUAL`` groups are equal in both, so fingerprints are joined
on the grid cells of every choice of ``EQUAL`` groups.  More equal groups mean more
cells for each fingerprint but far fewer comparisons.  Equal texts share one
fingerprint, and a task returns a spanning forest of its links rather than all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import connected_components, spanning_forest
from stratum.llm.tables import read_table, stored, with_number_ids, with_text_ids

LOW_BITS = 0x5555555555555555
EQUAL = 2  # groups of counts that a cell fixes
TASK_ROWS = 500_000


def fingerprint(text: str | None, width: int, seed: int = 42) -> int:
    """Signed 64-bit SimHash over word shingles; a text without words gives 0, one with fewer than ``width`` words is a single shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]]
    last = max(len(words) - width, 0) + 1
    bounds = zip(starts[:last].tolist(), (ends[min(width, len(words)) - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in bounds), np.uint64, last)
    # Bits as bytes, eight to a word; 255 rows can be added before a byte overflows.
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").view(np.uint64)
    sums = np.add.reduceat(bits, np.arange(0, last, 255), axis=0).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * sums > last, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """doc_id and fingerprint of every row; a null text counts as empty."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "fingerprint": np.array([fingerprint(t, width) for t in b["text"]], np.int64)})

    return with_number_ids(with_text_ids(documents.select("doc_id", "text")).mapInPandas(each, "doc_id string, fingerprint long"))


def cell_links(cells: np.ndarray, prints: np.ndarray, codes: np.ndarray, max_bits: int, block: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest, as positions, of all pairs of a cell within ``max_bits``; ``cells`` are sorted.

    Every row meets the next one of its cell, then the one after it, and so on: many
    small cells take as few steps as one of them.  Memory grows with the rows only.
    """
    ends = np.searchsorted(cells, cells, side="right")
    parent, rows, ahead = np.arange(len(cells)), np.arange(len(cells)), 1
    near, waiting = [], 0
    while len(rows := rows[rows + ahead < ends[rows]]):
        for at in range(0, len(rows), block):
            i = rows[at : at + block]
            i = i[np.bitwise_count(codes[i] ^ codes[i + ahead]) <= max_bits]
            i = i[np.bitwise_count(prints[i] ^ prints[i + ahead]) <= max_bits]
            near.append((i, i + ahead))
            waiting += len(i) + 1
            if waiting > max(block, len(cells)):
                parent, near, waiting = spanning_forest(parent, *map(np.concatenate, zip(*near))), [], 0
        ahead += 1
    if near:
        parent = spanning_forest(parent, *map(np.concatenate, zip(*near)))
    child = np.flatnonzero(parent != np.arange(len(parent)))
    return child, parent[child]


def near_duplicates(documents: DataFrame, width: int = 4, max_bits: int = 4, cell_rows: int = 50_000) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``max_bits`` bits.

    Takes doc_id and text; other columns are ignored.  Returns doc_id,
    fingerprint (16 hex digits) and component_id, the smallest doc_id reachable
    over links, for every row.  Null and empty texts have fingerprint zero.  A row
    without doc_id gets a fingerprint, and a component_id if a document with an id
    is linked to it.  Repeated rows come out as often as they came in.

    A cell with more than ``cell_rows`` fingerprints is dealt into parts, and each pair
    of its parts is compared on its own, so no task gets a whole large cell.
    """
    prints = stored(fingerprints(documents, width), "fingerprints")
    unique = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")

    x, low = F.col("fingerprint"), F.lit(LOW_BITS)
    half = F.shiftrightunsigned(x, 1)
    code = F.shiftleft(x.bitwiseAND(half).bitwiseAND(low), 1).bitwiseOR(x.bitwiseOR(half).bitwiseAND(low))
    groups = max_bits + EQUAL
    edges = [round(g * 32 / groups) for g in range(groups + 1)]
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    masks = [sum(3 << 2 * s for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    choices = [signed(sum(chosen)) for chosen in combinations(masks, EQUAL)]
    # A cell goes by its hash; two cells that share one are only compared in vain.
    cell = F.explode(F.array(*[F.xxhash64(F.lit(m), F.col("code").bitwiseAND(F.lit(m))) for m in choices]))
    spread = unique.select("fingerprint", code.alias("code")).withColumn("cell", cell)
    large = stored(spread.groupBy("cell").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("parts")).where("parts > 1"), "large-cells")
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    pairs = F.explode(F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.xxhash64("cell", F.least(part, p), F.greatest(part, p))))
    tasks = max(math.ceil(unique.count() * len(choices) / TASK_ROWS), documents.sparkSession.sparkContext.defaultParallelism)
    dealt = spread.join(large, "cell", "left").select("fingerprint", "code", pairs.alias("cell")).withColumn("task", F.pmod("cell", F.lit(tasks)))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cell")
        p = rows["fingerprint"].to_numpy()
        child, root = cell_links(rows["cell"].to_numpy(), p.view(np.uint64), rows["code"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": p[child], "b": p[root]})

    linked = dealt.groupBy("task").applyInPandas(links, "a long, b long")
    reached = connected_components(linked)
    # Components are of fingerprints; their name is the smallest doc_id of any member.
    member = unique.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = member.join(named, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash groups over four-word shingles of all documents."""
    return near_duplicates(read_table(spark, root, "documents"), width=4, max_bits=4)
