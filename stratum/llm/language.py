"""Language identification from averaged subword embeddings.

A text is the mean of the embeddings of its hashed byte 2- to 4-grams, followed by
a linear softmax.  Embeddings and softmax are trained with stochastic gradient
descent.  Scores are calibrated by temperature on rows kept out of training, and
the same rows give the score under which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.tables import balanced_sample, read_table, with_number_ids, with_text_ids

UNKNOWN = "und"
BUCKET_BITS = 13
DIMENSIONS = 16
#: ASCII letters in lower case; other ASCII characters separate words; bytes of other characters stay.
PLAIN = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def subwords(text: str) -> np.ndarray:
    """Share of each hashed byte n-gram of the whole text."""
    b = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass").translate(PLAIN) + b" ", np.uint8).astype(np.uint32)
    pair = b[:-1] | b[1:] << np.uint32(8)
    grams = [pair, pair[:-1] | b[2:] << np.uint32(16), pair[:-2] | pair[2:] << np.uint32(16)]
    counts = sum(np.bincount((g * np.uint32(2654435761) + np.uint32(i * 40503)) * np.uint32(2246822519) >> np.uint32(32 - BUCKET_BITS), minlength=1 << BUCKET_BITS) for i, g in enumerate(grams))
    return (counts / max(counts.sum(), 1)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def scores(self, shares: np.ndarray) -> np.ndarray:
        z = (shares @ self.embeddings @ self.weights + self.bias) / self.temperature
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def train(shares: np.ndarray, labels: list[str], epochs: int = 25, batch: int = 32, rate: float = 0.5, kept: float = 0.99, seed: int = 0) -> LanguageModel:
    """Fit on four fifths of the rows; calibrate temperature and rejection on the rest.

    A prediction is rejected under the score that ``kept`` of the rightly predicted
    calibration rows reach.  So texts unlike all those learned are rejected however good
    the model is, and wrong labels don't raise the limit for clean texts.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    order = rng.permutation(len(y))
    held, fit = order[: len(y) // 5], order[len(y) // 5 :]
    spread = 1 / np.sqrt(np.einsum("ij,ij->j", shares, shares) / len(shares) + 1e-8)  # each gram's step by its own size, as shares differ widely
    m = LanguageModel(languages, rng.normal(0, 0.1, (shares.shape[1], DIMENSIONS)).astype(np.float32), rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // batch)):
            x = shares[rows]
            miss = m.scores(x)
            miss[np.arange(len(rows)), y[rows]] -= 1
            miss /= len(rows)
            mean = x @ m.embeddings
            m.embeddings -= step * spread[:, None] * (x.T @ (miss @ m.weights.T))
            m.weights -= step * (mean.T @ miss)
            m.bias -= step * miss.sum(axis=0)
    if len(held):
        z, right = shares[held] @ m.embeddings @ m.weights + m.bias, y[held]

        def loss(t: float) -> float:
            s = z / t
            return float((np.log(np.exp(s - s.max(1, keepdims=True)).sum(1)) + s.max(1) - s[np.arange(len(s)), right]).mean())

        m.temperature = min(np.geomspace(0.25, 8, 41), key=loss)
        p = m.scores(shares[held])
        good = p.max(1)[p.argmax(1) == right]
        m.least_score = float(np.quantile(good, 1 - kept, method="lower")) if len(good) else 1.0
    return m


def fit_languages(labelled: DataFrame, sample_rows: int = 1500) -> LanguageModel | None:
    """Train on at most ``sample_rows`` rows of doc_id, text and lang, as many of each language as there are; None if no row has all three."""
    usable = labelled.select("doc_id", "lang", "text").where("doc_id is not null and lang is not null and text is not null")
    chosen = balanced_sample(usable, "lang", sample_rows).select("doc_id").distinct()

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "lang": b["lang"], "shares": [subwords(t).tobytes() for t in b["text"]]})

    # At most sample_rows ids, so the broadcast is small at any input size.
    rows = usable.join(F.broadcast(chosen), "doc_id").mapInPandas(each, "doc_id long, lang string, shares binary").toPandas()
    if not len(rows):
        return None
    rows = rows.sort_values(["doc_id", "lang"])
    labels, shares = rows["lang"].tolist(), np.frombuffer(b"".join(rows.pop("shares")), np.float32)
    return train(shares.reshape(len(labels), -1), labels)


def detect_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and accepted for each row of ``documents`` (doc_id, text).

    Null texts and texts without a letter are ``und`` with score 0 and not
    accepted, as is everything without a model.  Other texts get the likeliest
    language; accepted is false if its score is under the calibrated limit.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.iloc[at : at + 256]
                known = np.array([m is not None and has_letter(t) for t in part["text"]], bool)
                names, scores = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                if known.any():
                    p = m.scores(np.stack([subwords(t) for t in part["text"][known]]))
                    names[known] = np.array(m.languages, object)[p.argmax(1)]
                    scores[known] = p.max(1)
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": names, "score": scores, "accepted": known & (scores >= (m.least_score if m else 1))})

    return with_number_ids(with_text_ids(documents.select("doc_id", "text")).mapInPandas(each, "doc_id string, lang_pred string, score double, accepted boolean"))


def held_out(parts: int, part: int):
    """True for the rows of one of ``parts`` fixed shares of documents."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out fifth."""
    documents = read_table(spark, root, "documents")
    model = fit_languages(documents.where(~held_out(5, 0)))
    return detect_languages(documents, model).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "accepted")
