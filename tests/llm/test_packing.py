import math
import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stratum.llm import packing


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40), max_size=12))
def test_plan_has_one_place_for_each_piece(histogram):
    places = packing.plan(histogram, 50)
    room, count = defaultdict(list), defaultdict(int)
    for r in places.itertuples():
        assert r.first == count[r.length]
        count[r.length] += r.each * r.times
        for s in range(r.times):
            room[r.sequence + s] += [(r.offset + k * r.length, r.length) for k in range(r.each)]
    assert dict(count) == histogram and sorted(room) == list(range(len(room)))
    for parts in room.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 50
    total = sum(k * n for k, n in histogram.items())
    assert len(room) <= max(2 * math.ceil(total / 50), 1 if total else 0)


def test_short_pieces_share_sequences():
    for histogram, size, least in (({40: 30}, 2048, 1), ({1: 500}, 2048, 1), ({50: 3, 7: 20}, 100, 3), ({60: 5}, 100, 5)):
        assert (lambda p: p["sequence"] + p["times"])(packing.plan(histogram, size)).max() == least


def check(docs, found, size):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, sequences = [], defaultdict(list)
    for d, t in docs:
        ids = model.encode(t or "", add_special_tokens=False).ids + [0]
        for k in range(0, len(ids), size):
            part = np.array(ids[k : k + size], "<u4")
            want.append((d, k // size, k, len(part), zlib.crc32(part.tobytes())))
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found), key=str) == sorted(want, key=str)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(n for _, n in parts) <= size
    return len(sequences), math.ceil(sum(w[3] for w in want) / size)


def test_pieces_tokens_and_places(odd_documents):
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    for size in (64, 2048):
        used, least = check(docs, packing.pack_texts(odd_documents, size=size).collect(), size)
        assert used <= least + 2


def test_table_is_packed_tightly(spark, data_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    used, least = check(docs, packing.packed_documents(spark, f"{data_dir}/sf0.001").collect(), 2048)
    assert used <= least + 1


def test_no_documents(no_documents):
    assert packing.pack_texts(no_documents).count() == 0
