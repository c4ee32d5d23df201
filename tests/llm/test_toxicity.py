import itertools
import math
import random

import numpy as np

from stratum.llm import toxicity


def test_marginals_equal_sums_over_all_paths():
    rng = np.random.default_rng(0)
    evidence, steps = rng.normal(0, 2, 11), np.array([[1.0, 0.5], [0.7, 3.0]])
    starts, lengths = np.array([0, 4, 5]), np.array([4, 1, 6])
    found = toxicity.marginals(evidence, starts, lengths, steps)
    for s, n in zip(starts, lengths):
        total, one = 0, np.zeros(n)
        for path in itertools.product((0, 1), repeat=int(n)):
            w = math.exp(sum(e for e, p in zip(evidence[s : s + n], path) if p)) * math.prod(steps[a][b] for a, b in zip(path, path[1:]))
            total += w
            one += w * np.array(path)
        assert np.allclose(found[s : s + n], one / total)


def labelled(seed, n):
    """Made-up texts; every fifth one has invented insults, whose endings vary."""
    rng = random.Random(seed)
    texts = []
    for i in range(n):
        words = ["".join(rng.choices(["ta", "re", "mo", "li", "su"], k=3)) for _ in range(rng.randint(5, 60))]
        if i % 5 == 0:
            for _ in range(rng.randint(1, 3)):
                words.insert(rng.randrange(len(words)), rng.choice(["zorgak", "blimf"]) + rng.choice(["", "en", "os"]))
        texts.append(" ".join(words))
    return texts


def test_held_out_documents_and_spans(spark, odd_documents):
    docs = lambda seed: spark.createDataFrame(list(enumerate(labelled(seed, 500))), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)] + [(None, 1), (900, None), (1, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs(1), labels)
    texts = labelled(2, 500)
    for r in toxicity.toxic_spans(docs(2), model).collect():
        assert (r.score >= 0.7) == (r.doc_id % 5 == 0)
        words = [texts[r.doc_id][s.start : s.end] for s in r.spans]
        assert all(w.startswith(("zorgak", "blimf")) for w in words) and bool(words) == (r.doc_id % 5 == 0)
    assert all(0 <= r.score < 0.7 for r in toxicity.toxic_spans(odd_documents, model).collect())


def test_without_labels_or_rows(spark, no_documents, odd_documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.fit_toxicity(odd_documents, none) is None
    assert {r.score for r in toxicity.toxic_spans(odd_documents, None).collect()} == {0.0}
    assert toxicity.toxic_spans(no_documents, None).count() == 0


def test_spans_stay_in_place_after_letters_that_grow_in_lower_case(spark):
    docs = spark.createDataFrame(list(enumerate(labelled(1, 500))), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    text = "\u0130stanbul \u0130zmir tamo zorgak remo"  # made up
    [row] = toxicity.toxic_spans(spark.createDataFrame([(1, text)], docs.schema), model).collect()
    assert [text[s.start : s.end] for s in row.spans] == ["zorgak"]
