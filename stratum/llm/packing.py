"""Packing of tokenised documents into training sequences of a fixed length.

Only the histogram of piece lengths matters for a packing, and it has at most one
entry per length.  The configuration linear program (how often to use which
combination of lengths) is solved on it by multiplicative weights: lengths that
are short of places get dearer, and a knapsack table finds the most valuable
combinations at these prices.  The solution is rounded down and what remains goes
by best fit, largest first.  Spark then numbers the pieces of each length and gives
the n-th piece the n-th place.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.tables import read_table, stored

PIECES = "doc_id long, piece int, start long, length long, ids binary"
#: Separators that Python splits at but the vocabulary counts as symbols.
ODD_SPACE = re.compile("[\x1c-\x1f]")


def knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best total price within each capacity, any number of each length, and the last length added (-1: none)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    by = np.argsort(lengths)
    sizes, worth = lengths[by], prices[by]
    upto = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for c in range(1, capacity + 1):
        best[c], last[c] = best[c - 1], -1 if last[c - 1] < 0 else last[c - 1]
        if upto[c]:
            value = best[c - sizes[: upto[c]]] + worth[: upto[c]]
            k = value.argmax()
            if value[k] > best[c]:
                best[c], last[c] = value[k], by[k]
    return best, last


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 60) -> dict[tuple[int, ...], float]:
    """Approximate solution of the covering program: how often to use each combination (positions in ``lengths``, sorted)."""
    used: dict[tuple[int, ...], float] = defaultdict(float)
    covered = np.zeros(len(lengths))
    for turn in range(1, rounds + 1):
        goal = counts * turn / rounds
        prices = lengths * np.exp(np.clip(8 * (goal - covered) / counts, -30, 30))
        best, last = knapsack(lengths, prices, capacity)
        value = prices + best[capacity - lengths]
        for i in np.argsort(-value):
            short = goal[i] - covered[i]
            if short <= 0:
                continue
            config, room = [i], capacity - lengths[i]
            while last[room] >= 0:
                config.append(last[room])
                room -= lengths[last[room]]
            config = Counter(config)
            times = short / config[i]
            used[tuple(sorted(config.elements()))] += times
            for j, n in config.items():
                covered[j] += n * times
    return used


def plan(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for all pieces of a length histogram.

    A row: from the ``first``-th piece of ``length`` on, ``each`` pieces go to each of
    ``times`` sequences from number ``sequence``, side by side from ``offset``.
    """
    lengths = np.array(sorted(histogram, reverse=True), dtype=np.int64)
    left = np.array([histogram[n] for n in lengths], dtype=np.int64)
    open_bins: dict[int, list[tuple[Counter, int]]] = defaultdict(list)  # by free room
    if len(lengths):
        used = configurations(lengths, left.astype(float), capacity)
        fill = lambda c: sum(int(lengths[i]) for i in c)
        for config in sorted(used, key=lambda c: (-fill(c), -used[c], c)):
            n = Counter(config)
            times = min(int(used[config] + 0.5), *(int(left[i] // k) for i, k in n.items()), 1 << 62)
            if times > 0:
                open_bins[capacity - fill(config)].append((n, times))
                for i, k in n.items():
                    left[i] -= k * times
    rooms = np.zeros(capacity + 1, bool)
    for room, bins in open_bins.items():
        rooms[room] = bool(bins)
    for i, size in enumerate(lengths.tolist()):
        while left[i]:
            fits = rooms[size:].argmax() + size
            if not rooms[fits]:  # open as many sequences as these pieces fill, each with all that it can hold
                each = min(capacity // size, int(left[i]))
                times = int(left[i]) // each
                open_bins[capacity - each * size].append((Counter({i: each}), times))
                rooms[capacity - each * size] = True
                left[i] -= each * times
                continue
            n, times = open_bins[fits].pop()
            take = min(times, int(left[i]))
            if times > take and n:
                open_bins[fits].append((n, times - take))
            rooms[fits] = bool(open_bins[fits])
            open_bins[fits - size].append((n + Counter({i: 1}), take))
            rooms[fits - size] = True
            left[i] -= take
    rows, seen, sequence = [], Counter(), 0
    for bins in open_bins.values():
        for n, times in bins:
            offset = 0
            for i, each in sorted(n.items()):
                rows.append((int(lengths[i]), seen[i], each, times, sequence, offset))
                seen[i] += each * times
                offset += each * int(lengths[i])
            sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "times", "sequence", "offset"]).astype("int64")


class WordIds(dict):
    """Packed token ids by word.  Words are encoded many at a time, with a mark between them that no word holds."""

    MARK = "\x01"

    def __init__(self, tokenizer: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.model, self.remembered = Tokenizer.from_str(tokenizer), remembered
        self.mark = self.encode(self.MARK)

    def encode(self, text: str) -> bytes:
        return np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def learn(self, words: set[str], at_once: int = 2000) -> None:
        """Make sure that all of ``words`` can be looked up."""
        if len(self) > self.remembered:
            self.clear()
        new = [w for w in words if w not in self]
        single = [w for w in new if self.MARK in w or ODD_SPACE.search(w)] if len(self.mark) == 4 else new
        self.update((w, self.encode(w)) for w in single)
        new = [w for w in new if w not in self] if single else new
        for k in range(0, len(new), at_once):
            part = new[k : k + at_once]
            data = self.encode(f" {self.MARK} ".join(part))
            ends = 4 * np.flatnonzero(np.frombuffer(data, "<u4") == np.frombuffer(self.mark, "<u4"))
            self.update((w, data[a:b]) for w, a, b in zip(part, [0, *(ends + 4).tolist()], [*ends.tolist(), len(data)], strict=True))


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """Kept as long as the Python worker lives, so its later tasks know the frequent words."""
    return WordIds(tokenizer)


def token_pieces(documents: DataFrame, tokenizer: str, size: int, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts, close each with ``end_id`` and cut those over ``size`` tokens.

    ``tokenizer``: a file of the ``tokenizers`` library whose pre-tokenizer never
    joins words across white space; each distinct word is then encoded once.
    Returns one row per piece: doc_id, piece, start, length and ids (unsigned
    little-endian 32-bit).  Null and empty texts are the end id alone.
    """
    from tokenizers import Tokenizer

    shared = documents.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer).to_str())

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known, end = word_ids(shared.value), np.array([end_id], "<u4").tobytes()
        for b in batches:
            texts, ids, at = [t or "" for t in b["text"]], b["doc_id"].tolist(), 0
            while at < len(texts):
                upto, chars = at, 0
                while upto < len(texts) and (upto == at or chars < 2_000_000):
                    chars += len(texts[upto])
                    upto += 1
                words = [[t] if ODD_SPACE.search(t) else t.split() for t in texts[at:upto]]
                known.learn(set().union(*words))
                rows = []
                for doc, w in zip(ids[at:upto], words):
                    tokens = b"".join(map(known.__getitem__, w)) + end
                    rows += [(doc, k, 4 * size * k, tokens[4 * size * k : 4 * size * (k + 1)]) for k in range(math.ceil(len(tokens) / 4 / size))]
                at = upto
                yield pd.DataFrame({"doc_id": pd.array([r[0] for r in rows], "Int64"), "piece": [r[1] for r in rows], "start": [r[2] // 4 for r in rows], "length": [len(r[3]) // 4 for r in rows], "ids": [r[3] for r in rows]})

    return documents.select("doc_id", "text").mapInPandas(each, PIECES)


def pack(pieces: DataFrame, capacity: int, chunk_rows: int = 100_000) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces`` (doc_id, piece, length up to ``capacity``, more columns).

    No sequence holds more than ``capacity`` tokens, and its pieces lie side by side
    from 0.  Repeated rows are packed as often as they occur.
    """
    pieces = stored(pieces, "pieces")
    spark = pieces.sparkSession
    # Pieces of one length are numbered in chunks, each a task of its own, so a length that most pieces share is no bottleneck.
    chunks = max(1, math.ceil(pieces.count() / chunk_rows)) * 8
    dealt = pieces.withColumn("_chunk", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(chunks)))
    counts = stored(dealt.groupBy("length", "_chunk").agg(F.count("*").alias("n")), "piece-counts")
    # At most one row per length.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("length", "_chunk").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("_place", place).join(starts, ["length", "_chunk"]).withColumn("_place", F.col("_place") + F.col("_before")).drop("_chunk", "_before")

    places = plan(histogram, capacity).sort_values(["length", "first"])
    shared = spark.sparkContext.broadcast(places)
    columns = [c for c in pieces.columns]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = shared.value
        keys = p["length"].to_numpy() << 48 | p["first"].to_numpy()
        first, each, sequence, offset = (p[c].to_numpy() for c in ("first", "each", "sequence", "offset"))
        for b in batches:
            length, place = b["length"].to_numpy(), b["_place"].to_numpy()
            at = np.searchsorted(keys, length << 48 | place, side="right") - 1
            nth = place - first[at]
            yield b[columns].assign(sequence_id=sequence[at] + nth // each[at], offset=offset[at] + nth % each[at] * length)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(assign, f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None, size: int = 2048) -> DataFrame:
    """Every document's pieces with their sequence, place and checksum of the token ids."""
    return pack_texts(read_table(spark, root, "documents"), tokenizer, size)


def pack_texts(documents: DataFrame, tokenizer: str | None = None, size: int = 2048) -> DataFrame:
    """Tokenise and pack; ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    pieces = token_pieces(documents, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), size)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), size)
