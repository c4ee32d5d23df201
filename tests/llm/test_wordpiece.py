from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.llm import wordpiece


def greedy(word, vocabulary):
    data, at, n, longest = word.encode(), 0, 0, max(map(len, vocabulary), default=1)
    while at < len(data):
        at += next((k for k in range(min(longest, len(data) - at), 1, -1) if data[at : at + k] in vocabulary), 1)
        n += 1
    return n


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abcé", min_size=1, max_size=6), max_size=12), st.text("abcéd", max_size=20))
def test_equals_greedy_search(vocabulary, word):
    known = {v.encode() for v in vocabulary}
    assert wordpiece.LongestMatch(known)[word] == greedy(word, known)


def test_counts_of_odd_documents(odd_documents, no_documents):
    known = {b" the", b"tion", b"ing", b"xx", b"xxxxxxx", b" wor"}
    texts = sorted(((r.doc_id, r.text or "") for r in odd_documents.collect()), key=str)
    found = sorted(((r.doc_id, r.n_words, r.n_tokens) for r in wordpiece.token_counts(odd_documents, list(known)).collect()), key=str)
    words = [(d, wordpiece.WORDS.findall(t)) for d, t in texts]
    assert all("".join(w) == t for (_, w), (_, t) in zip(words, texts))
    assert found == sorted(((d, len(w), sum(greedy(x, known) for x in w)) for d, w in words), key=str)
    assert wordpiece.token_counts(no_documents, []).count() == 0
