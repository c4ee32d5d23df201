"""Large ids come out unchanged, also beside rows without one."""

import pytest

from stratum.llm import language, main_text, simhash, toxicity, wordpiece

IDS = {1152921504606846977, None, -5}


@pytest.mark.parametrize("of", [
    lambda d: language.detect_languages(d, None),
    lambda d: simhash.fingerprints(d, 4),
    lambda d: toxicity.toxic_spans(d, None),
    lambda d: wordpiece.token_counts(d, [bytes([b]) for b in range(256)]),
])
def test_document_ids(spark, of):
    docs = spark.createDataFrame([(i, "some words") for i in IDS], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in of(docs).collect()} == IDS


def test_page_ids(spark):
    pages = spark.createDataFrame([(i, None, "<p>some words</p>") for i in IDS], "page_id long, url string, html string").coalesce(1)
    assert {r.page_id for r in main_text.main_texts(pages).collect()} == IDS
