import random

import pytest

ODD_TEXTS = [None, "", " ", "\n\t", "a", "12 345", "ß é ñ 漢字 😀", "tab\tand\x1cseparator", "x" * 30_000, "word " * 9_000, "\x00 null byte", "a \x01 b\x01 \x01"]


def prose(rng, words):
    """Made-up text of words that have no meaning."""
    parts = ["the", "of", "and", "la", "der", "es", "tion", "ing", "ment", "keit", "ou", "ar", "en", "th"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture
def odd_documents(spark):
    """Odd texts, copies, near copies and shared passages, all made up; one row twice, one without an id, clashing column names."""
    rng = random.Random(7)
    texts = list(ODD_TEXTS)
    base = prose(rng, 120)
    passage = prose(rng, 60)
    for k in range(12):
        words = base.split()
        words[rng.randrange(len(words))] = f"edit{k}"
        texts.append(" ".join(words) if k % 3 else base)
        texts.append(prose(rng, 40) + " " + passage + " " + prose(rng, 30))
        texts.append(prose(rng, rng.randint(1, 200)))
    rows = [(3 * i, t, "en", 1, 2, "x") for i, t in enumerate(texts)]
    rows += [rows[20], (None, texts[-1], None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, block int, rank int, fingerprint string")


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.where("false")
