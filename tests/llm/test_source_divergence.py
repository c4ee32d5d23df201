import random
import re
from collections import Counter

from stratum.llm.source_divergence import frequencies, postings, source_divergence

ROWS = "doc_id long, text string, lang string, source string, term string, n int"


def by_hand(rows, least, top):
    texts = [("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""), lang or "", s or "") for _, t, lang, s, *_ in rows]
    terms = [(re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t), lang, s) for t, lang, s in texts]
    out = set()
    for lang in {x for _, x, _ in terms}:
        held = Counter(t for ts, x, _ in terms if x == lang for t in set(ts))
        kept = {t for t in held if held[t] >= least}
        sources = {s for _, x, s in terms if x == lang}

        def shares(of):
            n = Counter(t for ts, x, s in terms if x == lang and s in of for t in ts if t in kept)
            total = sum(n.values())
            return n, {t: 1 + 10**9 * (n[t] + 1) // (total + len(kept)) for t in kept}

        q = shares(sources)[1]
        for s in sources:
            n, p = shares({s})
            pairs = []
            for other in sources - {s}:
                r = shares({other})[1]
                pairs.append((sum((p[t] - r[t]) ** 2 // r[t] for t in kept), other))
            above = [((p[t] - q[t]) ** 2 // q[t], t) for t in kept if n[t] and p[t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", above, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out |= {(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)}
    return out


def test_divergence_equals_a_plain_count(spark):
    rng = random.Random(8)
    words = ["The", "the", "Wald", "été", "ÉTÉ", "漢字", "a1b", "x_y", "end.", "rare"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = [(k, " ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), "x", 1) for k in range(120)]
    rows += [rows[5], rows[5], (None, None, "zz", "only", None, None), (1, "", "zz", "two", None, None)]
    got = source_divergence(spark.createDataFrame(rows, ROWS), least_documents=3, top_terms=4).collect()
    assert {tuple(r) for r in got} == by_hand(rows, 3, 4) and len(got) == len({tuple(r) for r in got})


def test_terms_spread_over_blocks_and_batches(spark):
    rng = random.Random(9)
    rows = [(" ".join(rng.choices("abcdefgh", k=12)), rng.choice(["en", "de"]), rng.choice("xyz")) for _ in range(60)]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "3")
    try:
        found = frequencies(postings(spark.createDataFrame(rows, "text string, lang string, source string"), block_terms=5), 20).collect()
    finally:
        spark.conf.set(batch, before)
    uses = Counter((lang, t, source) for text, lang, source in rows for t in text.split())
    held = Counter((lang, t) for text, lang, _ in rows for t in set(text.split()))
    assert {(r["lang"], r["term"], s): n for r in found for s, n in zip(r["sources"], r["counts"])} == {u: n for u, n in uses.items() if held[u[:2]] >= 20}
    assert len(found) == sum(n >= 20 for n in held.values())


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], ROWS)).count() == 0
