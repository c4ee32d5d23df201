import re

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.llm import simhash
from stratum.llm.components import connected_components


def slow_fingerprint(text, width=4):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows, max_bits=4):
    """Smallest linked id of each row, by comparing all pairs."""
    prints = [slow_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {}
    for g, (doc, _) in zip(group, rows):
        if doc is not None:
            ids[g] = min(ids.get(g, doc), doc)
    return sorted(((d, f"{p:016x}", ids.get(g)) for (d, _), p, g in zip(rows, prints, group)), key=str)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="aAbÉ \n\x0b\x85\xa0z", max_size=60))
def test_fingerprint(text):
    assert simhash.fingerprint(text, 4) % (1 << 64) == slow_fingerprint(text)


def test_long_text_counts_all_shingles():
    text = " ".join(str(i * i) for i in range(3000))
    assert simhash.fingerprint(text, 4) % (1 << 64) == slow_fingerprint(text)


def test_groups_equal_brute_force(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    for cell_rows in (2_000_000, 7):
        found = simhash.near_duplicates(odd_documents, cell_rows=cell_rows)
        assert sorted(map(tuple, found.collect()), key=str) == slow_groups(rows)


def test_groups_of_the_table(spark, data_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    found = simhash.document_groups(spark, f"{data_dir}/sf0.001")
    assert sorted(map(tuple, found.collect()), key=str) == slow_groups(rows)


def test_no_documents(no_documents):
    assert simhash.near_duplicates(no_documents).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
