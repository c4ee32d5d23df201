"""Finding benchmark items that leaked into training documents.

An alignment that scores high enough holds so many of an item's words that some of
them are among its rarest ones, wherever the copy was edited.  Passages of documents
with a few of these close together are aligned to the item with Smith-Waterman.
How many documents of the corpus hold a word tells how rare it is; that decides
the work to do, never the result.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.tables import read_table

WORD = re.compile(r"\w+")
MATCH, MISS, GAP = 2, -1, -1
SEEDS = 4  # rare words of an item that a passage must hold; fewer for items that short
FOUND = "doc_id long, item_id long, score double, start long, end long"


def words_of(text: str) -> list[str]:
    """The words in lower case, one for each match in ``text``: lower-casing the text first would split words such as "İstanbul"."""
    return [w.lower() for w in WORD.findall(text)]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences and the end of the aligned part of ``passage``."""
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    ramp = -GAP * np.arange(len(passage) + 1)
    for word in item:
        now = np.maximum(row + GAP, 0)
        now[1:] = np.maximum(now[1:], row[:-1] + np.where(passage == word, MATCH, MISS))
        row = np.maximum.accumulate(now + ramp) - ramp  # gaps in the item, all at once
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def aligned(item: list[str], passage: list[str]) -> tuple[float, int, int]:
    """Score as a share of the item's own, and first and last + 1 aligned word of the passage."""
    codes, _ = pd.factorize(np.array(item + passage, object))
    a, b = codes[: len(item)], codes[len(item) :]
    best, end = align(a, b)
    _, back = align(a[::-1], b[:end][::-1])
    return best / (MATCH * len(item)), end - back, end


@dataclass
class Item:
    """A benchmark item, the fewest of its words that a copy holds, and the most words that a copy is long."""

    item_id: int
    words: list[str]
    least: int
    reach: int


def item_of(item_id: int, text: str, least_score: float) -> Item:
    """Each word that a copy lacks or adds costs a point, and each it holds gives two: that bounds both numbers."""
    words = words_of(text)
    n = len(words)
    least = min(n, max(math.ceil(least_score * n - 1e-9), 2))
    return Item(item_id, words, least, n + math.floor(MATCH * n * (1 - least_score) + 1e-9))


def common_words(item: list[str], passage: list[str]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    every = (1 << len(item)) - 1
    free = every
    for word in passage:
        if word in places:
            hit = free & places[word]
            free = (free + hit | free - hit) & every
    return len(item) - free.bit_count()


def copies(item: Item, words: list[str], least_score: float) -> Iterator[tuple[float, int, int]]:
    """Score, first and last + 1 word of each copy in ``words``, best first; long texts are read in overlapping parts."""
    at = 0
    while True:
        end = min(at + 8 * item.reach, len(words))
        last_start = end if end == len(words) else end - item.reach  # later copies may be cut off here
        following, parts = last_start, [(at, end)]
        while parts:
            lo, hi = parts.pop()
            if hi - lo < item.least or common_words(item.words, words[lo:hi]) < item.least:
                continue
            score, first, last = aligned(item.words, words[lo:hi])
            if score < least_score or last - first < item.least:
                continue
            if lo + first <= last_start:
                yield score, lo + first, lo + last
                following = max(following, lo + last)
            parts += [(lo, lo + first), (lo + last, hi)]
        if end == len(words):
            return
        at = following


def word_frequencies(documents: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many documents each of ``words`` stands."""
    shared = documents.sparkSession.sparkContext.broadcast(words)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, count = shared.value, Counter()
        for b in batches:
            for text in b["text"].dropna():
                count.update(known.intersection(words_of(text)))
        yield pd.DataFrame(count.items(), columns=["word", "documents"])

    # At most one row for each word of the items, which are in memory already.
    return {r["word"]: r["n"] for r in documents.select("text").mapInPandas(each, "word string, documents long").groupBy("word").agg(F.sum("documents").alias("n")).collect()}


@dataclass
class RareWords:
    """For each rare word's number, the items (by position) that it is a seed of: ``items[starts[w]:starts[w + 1]]``."""

    number: dict[str, int]
    starts: np.ndarray
    items: np.ndarray
    seeds: np.ndarray  # how many an item's copies hold at least


def rare_words(items: list[Item], frequency: dict[str, int]) -> RareWords:
    """Of n words of which a copy holds m, any n - m + k have k in the copy: take the rarest."""
    seeds = np.array([min(SEEDS, i.least) for i in items], np.int64)
    number: dict[str, int] = {}
    pairs = set()
    for at, item in enumerate(items):
        rarest = sorted(item.words, key=lambda w: (frequency.get(w, 0), w))[: len(item.words) - item.least + int(seeds[at])]
        pairs.update((number.setdefault(w, len(number)), at) for w in rarest)
    words, holders = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
    return RareWords(number, np.searchsorted(words, np.arange(len(number) + 1)), holders, seeds)


def near_seeds(words: list[str], rare: RareWords, reach: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Item (by position), first and last + 1 word of each stretch that can hold a copy."""
    codes = np.fromiter((rare.number.get(w, -1) for w in words), np.int64, len(words))
    places = np.flatnonzero(codes >= 0)
    codes = codes[places]
    sizes = rare.starts[codes + 1] - rare.starts[codes]
    within = np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)
    item, place = rare.items[np.repeat(rare.starts[codes], sizes) + within], np.repeat(places, sizes)
    order = np.argsort(item, kind="stable")
    item, place = item[order], place[order]
    other = np.arange(len(item)) + rare.seeds[item] - 1  # the hit that completes the seeds
    inside = np.flatnonzero(other < len(item))
    other = other[inside]
    good = (item[other] == item[inside]) & (place[other] - place[inside] < reach[item[inside]])
    open_item, lo, hi = -1, 0, 0
    for i, first, last in zip(item[inside[good]].tolist(), place[inside[good]].tolist(), place[other[good]].tolist()):
        start, end = max(0, last - int(reach[i]) + 1), min(len(words), first + int(reach[i]))
        if i == open_item and start <= hi:
            hi = end
            continue
        if open_item >= 0:
            yield open_item, lo, hi
        open_item, lo, hi = i, start, end
    if open_item >= 0:
        yield open_item, lo, hi


def leaked_items(documents: DataFrame, items: DataFrame, least_score: float = 0.5, block_chars: int = 16_000_000) -> DataFrame:
    """doc_id, item_id, score, start and end (character offsets) of each passage that copies an item, in edited form too.

    ``documents`` has doc_id and text, ``items`` item_id and text.  The score is the
    alignment's share of a perfect one; passages under ``least_score`` are left out,
    as are single words of longer items.  Null or wordless texts and rows without an
    id match nothing; clean documents have no row.  Repeated documents or items give
    one row per distinct passage.

    The items are looked up in blocks of ``block_chars`` characters, each of which is
    broadcast; the documents are read twice per block.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null").distinct()
    documents = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    out = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
        block = [i for r in rows if (i := item_of(r["item_id"], r["text"], least_score)).words]
        found = copies_of(documents, block, least_score)
        out = found if out is None else out.unionByName(found)
    return out


def copies_of(documents: DataFrame, items: list[Item], least_score: float) -> DataFrame:
    """Rows of FOUND for all copies of ``items``."""
    rare = rare_words(items, word_frequencies(documents, {w for i in items for w in i.words}))
    shared = documents.sparkSession.sparkContext.broadcast((items, rare))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, rare = shared.value
        reach = np.array([i.reach for i in items], np.int64)
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                words, spans = words_of(text), None
                for i, lo, hi in near_seeds(words, rare, reach):
                    for score, first, last in copies(items[i], words[lo:hi], least_score):
                        spans = spans or [m.span() for m in WORD.finditer(text)]
                        rows.append((doc_id, items[i].item_id, score, spans[lo + first][0], spans[lo + last - 1][1]))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "start", "end"])

    return documents.mapInPandas(each, FOUND).distinct()


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the documents that copies a benchmark item."""
    return leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
