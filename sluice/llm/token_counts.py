"""Token counts of whole texts without producing the tokens.

Most running text consists of words that the vocabulary holds as one token.  Which strings
encode alone as one token is proven once per vocabulary with its own library; a word among
them counts as one, and only the rest is cut into pre-tokens and merged.
"""

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.llm.byte_bpe import Remembered
from sluice.llm.word_bpe import load, separate


def prove_whole_tokens(path: str) -> set[bytes]:
    """Every string of the vocabulary, as UTF-8, that encodes alone as one token."""
    bpe = load(path)
    strings = []
    for token in bpe.whole:
        try:
            strings.append(token.decode())
        except UnicodeDecodeError:
            continue  # part of a character, so never a word of a text
    found = bpe.library.encode_batch_fast(strings, add_special_tokens=False)
    return {s.encode() for s, e in zip(strings, found) if len(e.ids) == 1}


class TokenCounter:
    def __init__(self, path: str):
        self.bpe = load(path)
        self.whole = prove_whole_tokens(path)
        self.runs = Remembered(self._run, 400_000)

    def _run(self, run: bytes) -> int:
        if run in self.whole:
            return 1
        text = run.decode()
        pieces = self.bpe.pieces(text)
        if pieces is None:
            return len(self.bpe.with_library(text))
        return sum(1 if p.encode() in self.whole else len(self.bpe.merge(p)) for p in pieces)

    def count(self, text: bytes) -> int:
        return sum(map(self.runs.__getitem__, separate(text)))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(text: Column, vocabulary: str) -> Column:
    """Tokens of every text, as long; a null or empty text has none.

    ``vocabulary`` is the path of a tokenizers JSON file that every executor can read.
    Special strings inside a text count as the library counts them: one token each.
    """

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(vocabulary)
        for texts in batches:
            yield texts.map(tokens.count)
        tokens.runs.clear()  # Python workers outlive their task

    return F.pandas_udf(counts, "long")(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))
