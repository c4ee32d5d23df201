"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled, so token labels come first: a word counts as
toxic if it, or one of its beginnings, occurs in toxic documents far more often
than chance allows for the number of forms tested.  A two-state chain over the
words of each line is then trained on these token labels with hashed subword
features.  Forward-backward marginals give each word's probability; the document
score is a calibrated function of how many words are probably toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.language import held_out
from stratum.llm.tables import balanced_sample, read_table, with_number_ids, with_text_ids

TOKENS = re.compile(r"\w+|\n")
FEATURES = 1 << 18
TOXIC = 0.5  # a word's marginal from which on it is part of an offending span


def forms(word: str) -> list[str]:
    """The word and its beginnings of 4 to 7 characters."""
    return [f"={word}", *(word[:n] for n in range(4, min(7, len(word)) + 1))]


def lower_tokens(text: str) -> list[str]:
    """The tokens of ``text`` in lower case, one for each match in ``text`` itself.

    Lower-casing first is faster, but some letters become two characters, which can split a word.
    """
    lower = text.lower()
    return TOKENS.findall(lower) if len(lower) == len(text) else [w.lower() for w in TOKENS.findall(text)]


def hashed(word: str) -> list[int]:
    return [crc32(f.encode("utf-8", "surrogatepass")) % FEATURES for f in forms(word)]


def marginals(evidence: np.ndarray, starts: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probability of state 1 at each position, for all lines at once.

    ``evidence``: log weight of state 1 against 0; a line holds ``lengths[i]``
    positions from ``starts[i]``; ``steps``: 2 x 2 weights of state pairs.
    """
    by = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[by], lengths[by]
    weight = np.exp(np.clip(evidence, -30, 30))
    ahead = np.empty((len(evidence), 2))
    long = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")  # lines longer than t
    state = np.full((len(starts), 2), 0.5)
    for t, n in enumerate(long):
        at = starts[:n] + t
        state = state[:n] @ steps if t else state[:n]
        state[:, 1] *= weight[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    back = np.ones((len(starts), 2))
    out = np.empty(len(evidence))
    for t in range(len(long) - 1, -1, -1):
        n = long[t]
        at = starts[:n] + t
        both = ahead[at] * back[:n]
        out[at] = both[:, 1] / both.sum(axis=1)
        back[:n, 1] *= weight[at]
        back[:n] = back[:n] @ steps.T
        back[:n] /= back[:n].sum(axis=1, keepdims=True)
    return out


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    steps: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def score(self, expected: np.ndarray) -> np.ndarray:
        """Document score from the weight of toxic words."""
        return 1 / (1 + np.exp(-(np.clip(self.slope * np.log(expected + 1e-3) + self.offset, -50, 50))))


def toxic_words(words: list[set[str]], toxic: np.ndarray) -> set[str]:
    """Words with a form whose share of toxic documents can't be chance, given how many forms there are."""
    rate = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    seen, bad = Counter(), Counter()
    for w, t in zip(words, toxic):
        of = {f for x in w for f in forms(x)}
        seen.update(of)
        if t:
            bad.update(of)
    need = np.log(len(seen) + 1)

    def surprise(k: int, n: int) -> float:
        p = k / n
        return 0.0 if p < 0.9 else k * np.log(p / rate) + ((n - k) * np.log((1 - p) / (1 - rate)) if k < n else 0)

    marked = {f for f, k in bad.items() if k > 1 and surprise(k, seen[f]) > need}
    return {w for w in set().union(*words) if marked.intersection(forms(w))} if marked else set()


def without_copies(lines: list[list[str]], width: int = 5, marks: int = 8) -> list[int]:
    """Positions of texts that share none of their smallest shingle hashes with an earlier one.

    Copies of one toxic text would make each of its words look toxic.
    """
    seen: set[int] = set()
    first = []
    for i, words in enumerate(lines):
        shingles = {crc32(" ".join(words[k : k + width]).encode("utf-8", "surrogatepass")) for k in range(max(1, len(words) - width + 1))}
        least = sorted(shingles)[:marks]
        if seen.isdisjoint(least):
            first.append(i)
        seen.update(least)
    return first


def train(texts: list[str], toxic: np.ndarray, rounds: int = 60, window: int = 24, hits: int = 20, others: int = 4, seed: int = 0) -> ToxicityModel:
    """Train the chain on windows of labelled words, then fit the document score on all texts.

    Each text gives up to ``hits`` windows around its toxic words and ``others`` anywhere, drawn from all of it.
    """
    rng = np.random.default_rng(seed)
    lines = [lower_tokens(t) for t in texts]
    first = without_copies(lines)
    texts, lines, toxic = [texts[i] for i in first], [lines[i] for i in first], toxic[first]
    bad = toxic_words([set(x) - {"\n"} for x in lines], toxic)
    known: dict[str, int] = {}
    rows, marks = [], []
    for words, t in zip(lines, toxic):
        found = [i for i, w in enumerate(words) if w in bad] if t else []
        if len(found) > hits:
            found = rng.choice(found, hits, replace=False)
        for i in [*found, *rng.integers(0, max(len(words), 1), others)]:
            part = [w for w in words[max(0, i - int(rng.integers(window))) :][:window] if w != "\n"]
            if len(part) > 1:
                rows.append([known.setdefault(w, len(known)) for w in part])
                marks.append([t and w in bad for w in part])
    table = [hashed(w) for w in known]
    counts = np.array([len(x) for x in table], int)
    flat, owner = np.array([i for x in table for i in x], int), np.repeat(np.arange(len(table)), counts)
    lengths = np.array([len(r) for r in rows], int)
    starts = np.r_[0, lengths.cumsum()[:-1]].astype(int) if len(rows) else np.array([], int)
    word, gold = np.array([i for r in rows for i in r], int), np.array([m for r in marks for m in r], float)
    inner = np.ones(len(word), bool)
    inner[starts] = False
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (gold[np.flatnonzero(inner) - 1].astype(int), gold[inner].astype(int)), 1)
    pairs += 1
    # Weights of state pairs against those of independent states, from labelled neighbours; evidence is fitted under them.
    share = pairs.sum(axis=0) / pairs.sum()
    m = ToxicityModel(np.zeros(FEATURES), -4.0, pairs / pairs.sum(axis=1, keepdims=True) / share)
    speed = np.full(FEATURES, 1e-8)
    for _ in range(rounds if len(rows) else 0):
        evidence = np.bincount(owner, m.weights[flat], len(table))
        miss = gold - marginals(evidence[word] + m.bias, starts, lengths, m.steps)  # the log likelihood's slope
        by_word = np.bincount(word, miss, len(table))
        slope = np.bincount(flat, by_word[owner], FEATURES) - 0.01 * m.weights
        speed += slope**2
        m.weights += 0.7 * slope / np.sqrt(speed)
    expected = toxic_weight(texts, Evidence(m))[0]
    x, y = np.log(expected + 1e-3), toxic.astype(float)
    a, b = 1.0, 0.0
    for _ in range(100):  # Newton steps of a slightly damped logistic fit
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w, e = p * (1 - p) + 1e-6, y - p
        h = np.array([[(w * x * x).sum() + 1, (w * x).sum()], [(w * x).sum(), w.sum() + 1]])
        step = np.clip(np.linalg.solve(h, [(e * x).sum() - a, e.sum() - b]), -1, 1)
        a, b = a + step[0], b + step[1]
    m.slope, m.offset = float(max(a, 0.1)), float(b)
    return m


class Evidence(dict):
    """Log weight of the toxic state by word; remembers words it has seen.  Line breaks have none."""

    def __init__(self, model: ToxicityModel, remembered: int = 400_000):
        super().__init__({"\n": np.nan})
        self.model, self.remembered = model, remembered

    def __missing__(self, word: str) -> float:
        if len(self) > self.remembered:
            self.clear()
            self["\n"] = np.nan
        self[word] = value = sum(map(self.model.weights.item, hashed(word))) + self.model.bias
        return value


def toxic_weight(texts: list[str], evidence: Evidence) -> tuple[np.ndarray, dict[int, list[int]]]:
    """Weight of toxic words in each text, and the numbers of its offending tokens.

    Words that are probably toxic add up; without any, the likeliest one counts a little.  So the many near-zero
    probabilities of a long clean text don't add up.
    """
    tokens = [lower_tokens(t) for t in texts]
    sizes = np.array([len(t) for t in tokens], int)
    first = np.r_[0, sizes.cumsum()]
    values = np.fromiter(map(evidence.__getitem__, chain.from_iterable(tokens)), float, first[-1])
    owner = np.repeat(np.arange(len(texts)), sizes)
    breaks = np.isnan(values)
    edge = np.ones(len(values), bool)
    edge[1:] = breaks[1:] | breaks[:-1]
    edge[first[:-1][sizes > 0]] = True
    line = np.flatnonzero(edge)
    p = marginals(np.where(breaks, -30.0, values), line, np.diff(np.r_[line, len(values)]), evidence.model.steps)
    p[breaks] = 0
    offending: dict[int, list[int]] = {}
    for i in np.flatnonzero(p >= TOXIC):
        offending.setdefault(int(owner[i]), []).append(int(i - first[owner[i]]))
    most = np.zeros(len(texts))
    np.maximum.at(most, owner, p)
    return np.maximum(np.bincount(owner, np.where(p >= TOXIC, p, 0), len(texts)), most**2), offending


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> ToxicityModel | None:
    """Train on at most ``sample_rows`` documents with a toxic label of 0 or 1, half of them toxic if there are enough; None without any."""
    labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = balanced_sample(labelled, "toxic", sample_rows)
    # At most sample_rows labels, so the broadcast is small at any input size.
    rows = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return train(rows["text"].tolist(), rows["toxic"].to_numpy() == 1) if len(rows) else None


def toxic_spans(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id, score (0 to 1) and spans (start and end offset of each offending word) of every row.

    Null and empty texts have the lowest score and no spans; without a model all scores are 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def spans(text: str, numbers: list[int]) -> list[dict]:
        wanted = set(numbers)
        return [{"start": m.start(), "end": m.end()} for i, m in enumerate(TOKENS.finditer(text)) if i in wanted]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        evidence = Evidence(m) if m else None
        for b in batches:
            texts, at = [t or "" for t in b["text"]], 0
            while at < len(texts):
                upto, chars = at, 0
                while upto < len(texts) and (upto == at or chars < 4_000_000):
                    chars += len(texts[upto])
                    upto += 1
                part = texts[at:upto]
                n, found = toxic_weight(part, evidence) if m else (None, {})
                yield pd.DataFrame({"doc_id": b["doc_id"].iloc[at:upto].to_numpy(), "score": m.score(n) if m else np.zeros(len(part)), "spans": [spans(t, found[i]) if i in found else [] for i, t in enumerate(part)]})
                at = upto

    return with_number_ids(with_text_ids(documents.select("doc_id", "text")).mapInPandas(each, "doc_id string, score double, spans array<struct<start: int, end: int>>"))


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third's labels."""
    documents = read_table(spark, root, "documents")
    model = fit_toxicity(documents, read_table(spark, root, "labels").where(~held_out(3, 1)))
    return toxic_spans(documents, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")
