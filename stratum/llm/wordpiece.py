"""Token counts by greedy longest match, in time linear in the text.

The vocabulary becomes a trie.  Each node knows how many tokens are complete when
no child fits the next byte, and the node where matching goes on.  A word is
read once, byte by byte, and its pieces are counted without being built.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from stratum.llm.tables import read_table, with_number_ids, with_text_ids

#: How texts are split before matching: contractions, words, numbers and symbols with one leading space, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class LongestMatch(dict):
    """Number of greedy longest-match tokens of a word; remembers words it has seen.

    Every single byte counts as a token, whether or not the vocabulary has it.
    """

    def __init__(self, vocabulary: Iterable[bytes], remembered: int = 1_000_000):
        super().__init__()
        self.remembered = remembered
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for token in {*vocabulary, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][byte]
            whole[node] = True
        self.children, self.after, self.done = children, [0] * len(children), [0] * len(children)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in children[parent].items():
                    below.append(node)
                    if whole[node]:
                        self.done[node] = 1
                        continue
                    at, n = self.after[parent], self.done[parent]
                    while byte not in children[at]:
                        n += self.done[at]
                        at = self.after[at]
                    self.after[node], self.done[node] = children[at][byte], n
            level = below

    def __missing__(self, word: str) -> int:
        children, after, done = self.children, self.after, self.done
        node = total = 0
        for byte in word.encode("utf-8", "surrogatepass"):
            while byte not in children[node]:
                total += done[node]
                node = after[node]
            node = children[node][byte]
        while node:
            total += done[node]
            node = after[node]
        if len(self) >= self.remembered:
            self.clear()
        self[word] = total
        return total


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a rank file: base64 token, space, rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def token_counts(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, n_words and n_tokens of every row; null and empty texts have none.  ``vocabulary`` is broadcast."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = LongestMatch(shared.value)
        for b in batches:
            words = tokens = 0
            out = []
            for text in b["text"]:
                found = WORDS.findall(text or "")
                words, tokens = len(found), sum(map(lengths.__getitem__, found))
                out.append((words, tokens))
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_words": [w for w, _ in out], "n_tokens": [t for _, t in out]})

    return with_number_ids(with_text_ids(documents.select("doc_id", "text")).mapInPandas(each, "doc_id string, n_words long, n_tokens long"))


def document_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Greedy word-piece length of every document; ``vocabulary`` defaults to ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts(read_table(spark, root, "documents"), read_vocabulary(path))
