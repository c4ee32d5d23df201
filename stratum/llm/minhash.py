"""Near-duplicate groups by exact Jaccard similarity, found through circulant MinHash.

A shingle's place is given by a first permutation of 64-bit numbers.  A second one, shifted
round by k, gives the k-th coordinate of a signature: the least value that any shingle takes.
So two permutations make all coordinates.  Signatures are cut into bands, and texts that
agree in a whole band are candidates.  At a similarity of 0.8, 32 bands of 4 coordinates miss
a pair once in 20 million times.

Links are then confirmed on the full shingle sets, in two steps that never build all pairs of a large group:
each text first meets one hub, the text that shares most bands around it; then texts of a band that
this left in different groups are compared by their signatures and, if these are close, by their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.tables import read_table, stored

COORDINATES, BAND = 128, 4
#: Share of equal coordinates below which a pair isn't compared exactly.  Of pairs with a similarity of just 0.8, fewer than
#: one in a million fall below.
LIKELY = 0.6
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def permuted(x: np.ndarray, a: int, b: int) -> np.ndarray:
    """A permutation of all 64-bit numbers that scatters neighbours."""
    x = (x ^ (x >> np.uint64(30))) * ODD[a]
    x = (x ^ (x >> np.uint64(27))) * ODD[b]
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; fewer words than ``width`` are one shingle, none give an empty set."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return np.array([], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(words) - width, 0) + 1
    out = np.zeros(n, np.uint64)
    for k in range(min(width, len(words))):
        out = permuted(out + hashes[k : k + n], 0, 1) + np.uint64(k)
    return np.unique(out)


def signatures(sets: list[np.ndarray], block: int = 1 << 16) -> np.ndarray:
    """One row of ``COORDINATES`` per non-empty set."""
    out = np.full((len(sets), COORDINATES), np.iinfo(np.uint64).max, np.uint64)
    sizes = np.array([len(s) for s in sets])
    places, owner = permuted(np.concatenate(sets), 2, 3), np.repeat(np.arange(len(sets)), sizes)
    for at in range(0, len(places), block):
        part, who = places[at : at + block], owner[at : at + block]
        first = np.flatnonzero(np.r_[True, who[1:] != who[:-1]])
        for k in range(COORDINATES):
            least = np.minimum.reduceat(permuted(part + np.uint64(k), 4, 5), first)
            out[who[first], k] = np.minimum(out[who[first], k], least)
    return out


def described(documents: DataFrame, width: int) -> DataFrame:
    """doc_id and text with the number of shingles, an id of the set, its short signature and its bands."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = [shingle_set(t, width) for t in b["text"]]
            some = [k for k, s in enumerate(sets) if len(s)]
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
            short, bands = [b""] * len(sets), [[]] * len(sets)
            if some:
                full = signatures([sets[k] for k in some])
                keys = np.zeros((len(some), COORDINATES // BAND), np.uint64) + np.arange(COORDINATES // BAND, dtype=np.uint64)
                for k in range(BAND):
                    keys = permuted(keys + full[:, k::BAND], 0, 3)
                for k, row, key in zip(some, full.astype("<u2"), keys.view(np.int64)):
                    short[k], bands[k] = row.tobytes(), key
            yield pd.DataFrame({"doc_id": b["doc_id"], "text": b["text"], "n_shingles": [len(s) for s in sets], "node": nodes, "short": short, "bands": bands})

    schema = "doc_id string, text string, n_shingles long, node long, short binary, bands array<long>"
    return documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(each, schema)


def texts_of(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """node and text, once for each node in ``asked`` (distinct nodes).

    A bitmap of hashed nodes, of at most 8 MB, drops most other texts before any is sent to another task; an exact join
    follows.  With very many nodes the bitmap drops fewer, and the join does more.
    """
    asked = stored(asked, "asked-nodes")
    blocks = min(2048, 1 + asked.count() * 16 // 32768)
    slot = f"pmod(node, {blocks * 32768}L)"
    bits = asked.groupBy(F.expr(f"{slot} div 32768").alias("block")).agg(F.expr(f"bitmap_construct_agg({slot} % 32768)").alias("bits"))
    hit = F.expr(f"getbit(cast(conv(hex(substring(bits, cast({slot} % 32768 div 8 as int) + 1, 1)), 16, 10) as int), cast({slot} % 8 as int)) = 1")
    likely = rows.select("node", "text", F.expr(f"{slot} div 32768").alias("block")).join(F.broadcast(bits), "block").where(hit)
    # A semi join would be moved ahead of the bitmap, and every text sent.
    return likely.select("node", "text").join(asked, "node").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, rows: DataFrame, width: int, percent: int, at_once: int = 500) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Texts of the pairs are sent to the text ``a`` that they share; one with very many partners goes to several tasks.
    """
    pairs = stored(pairs, "candidate-pairs")
    part = F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / at_once)).cast("int").alias("part")
    dealt = pairs.join(pairs.groupBy("a").agg(F.count("*").alias("n")), "a").select("a", "b", part)
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = stored(texts_of(rows, asked), "candidate-texts")
    hubs = dealt.select("a", "part").distinct().withColumn("b", F.lit(None).cast("long")).withColumn("node", F.col("a"))
    sent = hubs.unionByName(dealt.withColumn("node", F.col("b"))).join(texts, "node").select("a", "part", "b", "text")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub: np.ndarray = np.array([], np.uint64)
        for batch in batches:
            links = []
            for a, b, text in zip(batch["a"], batch["b"], batch["text"]):
                own = shingle_set(text, width)
                if b is None:  # sorted first in its part
                    hub = own
                    continue
                common = len(np.intersect1d(hub, own, assume_unique=True))
                if 100 * common >= percent * (len(hub) + len(own) - common):
                    links.append((a, int(b)))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    sorted_rows = sent.repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
    return sorted_rows.withColumn("b", F.col("b").cast("string")).mapInPandas(compare, "a long, b long")


def likely_partners(k: int, prints: np.ndarray, group: np.ndarray, size: np.ndarray, percent: int, place: int) -> np.ndarray:
    """Positions after ``k`` in a cell that lie in other groups and have a close signature, closest first."""
    after = slice(k + 1, None)
    fits = 100 * np.minimum(size[after], size[k]) >= percent * np.maximum(size[after], size[k])
    rest = k + 1 + np.flatnonzero((group[after] != group[k]) & fits)
    same = prints[rest] == prints[k]
    here = same.reshape(len(rest), COORDINATES // BAND, BAND).all(axis=2).argmax(axis=1) == place  # other shared bands leave the pair to their first
    rest, equal = rest[here], same[here].sum(axis=1)
    return rest[np.argsort(-equal)][: (equal >= LIKELY * COORDINATES).sum()]


def cells_of(task: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The cells of a task with their signatures; many cells are small, so a task gets a number of them."""
    task = task.sort_values("cell")
    cell = task["cell"].to_numpy()
    edges = np.r_[0, 1 + np.flatnonzero(cell[1:] != cell[:-1]), len(cell)]
    prints = np.frombuffer(b"".join(task["short"]), "<u2").reshape(len(task), COORDINATES)
    for lo, hi in zip(edges, edges[1:]):
        yield task.iloc[lo:hi], prints[lo:hi]


def straggler_links(bands: DataFrame, nodes: DataFrame, rows: DataFrame, width: int, percent: int, cell_rows: int = 1_000, task_rows: int = 5_000) -> DataFrame:
    """Links (a, b) between texts of one band that lie in different groups, enough to join these groups.

    ``bands`` holds band, its place in the signature, node and label (the group so far).  A band of more than ``cell_rows`` texts is dealt into parts, and each pair of
    its parts is a cell of its own.  A first pass over signatures leaves out texts without a likely partner in their cell, so that few texts
    are sent.  Then pairs with close signatures are compared by their full sets, unless links found before already join their groups.
    """
    mixed = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo <> hi")
    parts = F.ceil(F.col("n") / cell_rows).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    cells = F.explode(F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.xxhash64("band", F.least(own, p), F.greatest(own, p))))
    dealt = stored(bands.join(mixed, "band").select("node", "label", "place", cells.alias("cell")), "mixed-cells")
    tasks = max(1, dealt.count() // task_rows)

    def with_partner(task: pd.DataFrame) -> pd.DataFrame:
        kept = []
        for cell, prints in cells_of(task):
            group, size, place = cell["label"].to_numpy(), cell["n_shingles"].to_numpy(), cell["place"].iloc[0]
            likely = np.zeros(len(cell), bool)
            for k in range(len(cell) - 1):
                partners = likely_partners(k, prints, group, size, percent, place)
                likely[partners] = True
                likely[k] |= len(partners) > 0
            kept.append(cell[likely])
        return pd.concat(kept)

    def links(task: pd.DataFrame) -> pd.DataFrame:
        found = [pair for cell, prints in cells_of(task) for pair in cell_links(cell, prints)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    def cell_links(cell: pd.DataFrame, prints: np.ndarray) -> list[tuple[int, int]]:
        node, group, size, text = (cell[c].to_numpy(copy=True) for c in ("node", "label", "n_shingles", "text"))
        found, sets = [], {}

        def shingles(k: int) -> frozenset:
            if k not in sets:
                sets[k] = frozenset(shingle_set(text[k], width).tolist())
            return sets[k]

        for k in range(len(node) - 1):
            for j in likely_partners(k, prints, group, size, percent, cell["place"].iloc[0]).tolist():
                if group[j] != group[k]:
                    common = len(shingles(k) & shingles(j))
                    if 100 * common >= percent * (size[k] + size[j] - common):
                        found.append((node[k], node[j]))
                        group[group == group[j]] = group[k]
        return found

    signed = dealt.withColumn("task", F.pmod("cell", F.lit(tasks))).join(nodes.select("node", "short", "n_shingles"), "node")
    likely = stored(signed.groupBy("task").applyInPandas(with_partner, signed.schema), "likely-cells")
    texts = texts_of(rows, likely.select("node").distinct())
    return likely.join(texts, "node").groupBy("task").applyInPandas(links, "a long, b long")


def near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``percent`` hundredths.

    Compares the sets of ``width``-word shingles of whole texts.  Takes doc_id and text; other columns are ignored.
    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept (whether that is the
    document itself) for every row.  Null texts and those without words have no shingles and are linked with nothing.  Repeated rows
    come out as often as they came in.  A row without doc_id gets the component_id of its group if a document with an id is in it, and isn't kept.
    """
    rows = stored(described(documents, width), "shingled")
    nodes = stored(rows.where("n_shingles > 0").select("node", "n_shingles", "short", "bands").dropDuplicates(["node"]), "distinct-sets")
    bands = nodes.select("node", F.posexplode("bands").alias("place", "band"))
    shared = stored(bands.join(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"), "shared-bands")

    reach = shared.groupBy("node").agg(F.sum("n").alias("reach"))
    known = stored(shared.join(reach, "node"), "bands-with-reach")
    hub = known.groupBy("band").agg(F.max(F.struct("reach", "node")).alias("hub"))
    first = known.join(hub, "band").where("hub.node <> node").groupBy("node").agg(F.max("hub").alias("hub"))
    first = stored(first.select(F.col("hub.node").alias("a"), F.col("node").alias("b")), "hub-pairs")
    links = stored(confirmed(first, rows, width, percent), "hub-links")

    groups = stored(connected_components(links), "hub-groups").withColumnRenamed("component", "label")
    labelled = shared.select("band", "place", "node").join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    links = links.unionByName(straggler_links(stored(labelled, "labelled-bands"), nodes, rows, width, percent))

    reached = stored(connected_components(links), "groups")
    # Components are of sets; their name is the smallest doc_id of any member.
    named = rows.where("n_shingles > 0").groupBy("node").agg(F.min(F.col("doc_id").cast("long")).alias("least"))
    member = named.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = member.join(member.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("node", "component_id")
    doc = F.col("doc_id").cast("long")
    return rows.select("doc_id", "n_shingles", "node").join(names, "node", "left").select(
        doc.alias("doc_id"), "n_shingles", F.when(F.col("n_shingles") == 0, doc).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with at least 80% of their four-word shingles in common."""
    return near_copies(read_table(spark, root, "documents"), width=4, percent=80)
