import random

from stratum.llm import decontamination
from tests.llm.conftest import prose


def test_finds_copies_and_edited_copies_only(spark, odd_documents):
    rng = random.Random(5)
    items = [(i, prose(rng, 30)) for i in range(8)] + [(50, None), (51, ""), (52, "!?"), (None, "no id"), (0, None)]
    docs = []
    for i in range(8):
        words = items[i][1].split()
        words[7], words[19] = "changed", "altered"
        del words[25]
        docs += [(100 + i, prose(rng, 50) + " " + items[i][1].upper() + " " + prose(rng, 9)), (200 + i, prose(rng, 20) + "\n" + ", ".join(words)), (300 + i, prose(rng, 400))]
    docs += [(1000 + k, f"{k} {items[0][1]} {k}") for k in range(60)]  # very many copies of one item
    docs = spark.createDataFrame(docs + [(None, items[3][1]), (400, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {(100 + i, i) for i in range(8)} | {(200 + i, i) for i in range(8)} | {(1000 + k, 0) for k in range(60)}
    for block_chars in (16_000_000, 400):
        found = decontamination.leaked_items(docs, benchmark, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    text = {r.doc_id: r.text for r in docs.collect()}
    for r in found:
        if r.doc_id < 200:
            assert text[r.doc_id][r.start : r.end].lower() == items[r.item_id][1] and r.score == 1
    assert decontamination.leaked_items(odd_documents, benchmark).count() == 0
    assert decontamination.leaked_items(docs, benchmark.where("false")).count() == 0


def test_finds_an_edited_copy_that_many_documents_hold(spark):
    item = [f"w{i}" for i in range(30)]
    edited = " ".join("changed" if i % 7 == 6 else w for i, w in enumerate(item))
    docs = [(0, " ".join(item))] + [(1 + k, f"{k} {edited}") for k in range(40)]
    found = decontamination.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(41))


def test_places_are_right_after_letters_that_grow_in_lower_case(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = [(0, "İstanbul " * 300 + item), (1, "İ " * 50 + item + " end" * 400)]
    found = decontamination.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, docs[r.doc_id][1][r.start : r.end], r.score) for r in found.collect()} == {(0, item, 1.0), (1, item, 1.0)}


def test_finds_every_copy_that_scores_enough(spark):
    rng = random.Random(3)
    items = [(k, [f"i{k}w{i}" if i % 2 else rng.choice(["the", "of", "and"]) for i in range(n)]) for k, n in enumerate([30, 30, 30, 30, 4, 3])]
    edit = lambda words, every: ["changed" if i % every == every - 1 else w for i, w in enumerate(words)]
    spread = [w for word in items[3][1] for w in (word, "more")]
    texts = [edit(items[0][1], 5), edit(items[1][1], 4), edit(items[2][1], 3), spread, edit(items[4][1], 3), edit(items[5][1], 2)]
    docs = [(k, " ".join(["before"] * 50 + t + ["after"] * 50 + t)) for k, t in enumerate(texts)]
    found = decontamination.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(k, " ".join(w)) for k, w in items], "item_id long, text string")).collect()
    own = [r for r in found if r.doc_id == r.item_id]
    assert sorted(r.doc_id for r in own) == [k for k in range(6) for _ in "ab"]
    assert all(r.score >= 0.5 for r in found)


def test_finds_each_of_many_copies_in_one_document():
    item = decontamination.item_of(1, " ".join(f"w{i}" for i in range(12)), 0.5)
    words = (item.words + ["between"] * 3) * 50
    assert sorted(decontamination.copies(item, words, 0.5)) == [(1.0, 15 * k, 15 * k + 12) for k in range(50)]


def slow_score(a, b):
    best, last = 0, [0] * (len(b) + 1)
    for x in a:
        now = [0]
        for j, y in enumerate(b, 1):
            now.append(max(0, last[j - 1] + (2 if x == y else -1), last[j] - 1, now[-1] - 1))
        best, last = max(best, *now), now
    return best / (2 * len(a))


def test_alignment_score():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.choices("abc", k=rng.randint(1, 12)) for _ in range(2))
        score, first, last = decontamination.aligned(a, b)
        assert score == slow_score(a, b) == (slow_score(a, b[first:last]) if last > first else 0)
