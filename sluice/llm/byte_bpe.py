"""Byte-level BPE encoding and decoding of whole texts from a file of merge ranks.

A text is cut by the vocabulary's split pattern and each piece is encoded alone.  The
encoder does not replay merges.  An Aho-Corasick automaton over the piece's bytes, mapped
to Latin-1 characters, gives the longest token at every position; the encoder takes the
longest token that may follow its left neighbour and backs up when a position leads
nowhere.  Two neighbours are compatible when merging their joint bytes by rank gives back
the same two tokens; that follows from the merges along their shared edge and is remembered
per pair.  A token sequence whose neighbours are
all compatible is the one that merging yields, so the result is exact, and each position
is visited a bounded number of times however long the piece is.
"""

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters with Unicode's White_Space property, as a character class.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Cuts only at white space, the same way as the split pattern does, so its runs can be cut further alone.
_RUNS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Runs and pieces that a Python worker remembers; beyond it, the memory starts anew.
REMEMBERED = 100_000
#: Rare words fill these memories faster: pieces, and pairs of neighbours.
REMEMBERED_PIECES, REMEMBERED_PAIRS = 100_000, 200_000
#: Characters that are encoded before their ids are handed on.
SLICE_CHARS = 2_000_000


class Remembered(dict):
    """A dictionary that computes missing values and starts anew when it is full."""

    def __init__(self, compute, limit: int = REMEMBERED):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


def merge_by_rank(symbols: list, rank_of) -> list:
    """Merge the adjacent pair of lowest rank, leftmost first, until none is left.

    ``rank_of(left, right)`` is None where a pair doesn't merge.
    """
    symbols = list(symbols)
    while len(symbols) > 1:
        best = min(((r, i) for i in range(len(symbols) - 1)
                    if (r := rank_of(symbols[i], symbols[i + 1])) is not None), default=None)
        if best is None:
            break
        i = best[1]
        symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {i: b for b, i in ranks.items()}
        self.size = {i: len(b) for b, i in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        #: The two tokens whose merge makes a token.
        self.halves: dict[int, tuple[int, int]] = {}
        for b, i in ranks.items():
            parts = merge_by_rank([b[k:k + 1] for k in range(len(b))],
                                  lambda x, y: None if x + y == b else ranks.get(x + y))
            if len(parts) == 2:
                self.halves[i] = ranks[parts[0]], ranks[parts[1]]
            # Single bytes match anywhere and are looked up; a token that merging never makes may not take part.
            if len(parts) == 2:
                self.automaton.add_word(b.decode("latin-1"), (len(b), i))
        self.automaton.make_automaton()
        self.single = [ranks.get(bytes([b])) for b in range(256)]
        self.compatible = Remembered(self._compatible, REMEMBERED_PAIRS)
        self.shorter = Remembered(self._shorter)
        self.pieces = Remembered(lambda piece: array("i", self.encode_piece(piece.encode())).tobytes(), REMEMBERED_PIECES)
        self.runs = Remembered(lambda run: b"".join(map(self.pieces.__getitem__, self.split.findall(run))))
        self.split = regex.compile(SPLIT_PATTERN)

    def forget(self) -> None:
        """Free what was remembered; Python workers outlive their task."""
        for memory in (self.compatible, self.shorter, self.pieces, self.runs):
            memory.clear()

    def _compatible(self, pair: int) -> bool:
        """Whether no merge across the edge of two tokens comes before the merges that make them.

        Undoes the later merge of the two edge tokens until both are single bytes.  ``before``
        is the rank of the merge undone last: a merge across the edge takes place only if it
        ranks lower, or as low and further left.
        """
        left, right = pair >> 32, pair & 0xFFFFFFFF
        before = len(self.ranks) + 256
        while True:
            across = self.ranks.get(self.token[left] + self.token[right])
            if across is not None and across < before:
                return False
            made = self.halves.get(left), self.halves.get(right)
            if made == (None, None):
                return True
            if made[1] is None or made[0] is not None and left > right:
                before, left = left, made[0][1]
            else:
                before, right = right + 1, made[1][0]

    def _shorter(self, token: int) -> int | None:
        """The longest other token that this one starts with."""
        b = self.token[token].decode("latin-1")
        return next((self.automaton.get(b[:n])[1] for n in range(len(b) - 1, 1, -1) if b[:n] in self.automaton),
                    self.single[ord(b[0])] if len(b) > 1 else None)

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        size, compatible, single, n = self.size, self.compatible, self.single, len(piece)
        # Ends come in ascending order, so the last match kept for a start is the longest.
        longest = {end + 1 - length: token for end, (length, token) in self.automaton.iter(piece.decode("latin-1"))}
        ids, starts, at, dead = [], [], 0, set()
        token, left = longest.get(0, single[piece[0]]), None
        while at < n:
            while token is not None and (at + size[token] in dead or left is not None and not compatible[left << 32 | token]):
                token = self.shorter[token]
            if token is None:  # no token fits here: shorten the one before
                dead.add(at)
                token, at = ids.pop(), starts.pop()
                left = ids[-1] if ids else None
            else:
                ids.append(token)
                starts.append(at)
                at += size[token]
                left, token = token, longest.get(at) if at in longest or at == n else single[piece[at]]
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.runs.__getitem__, _RUNS.findall(text))), np.int32)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: base64 of a token's bytes and its rank on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(read_ranks(path))


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of every token, which is all that decoding needs."""
    return {rank: token for token, rank in read_ranks(path).items()}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _encoded(ranks: str, text_col: str, decoded: bool):
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks)
        for batch in batches:
            texts, first = batch.column(text_col), 0
            while first < batch.num_rows:
                ids, size, end = [], 0, first
                while end < batch.num_rows and size < SLICE_CHARS:
                    text = texts[end].as_py() or ""
                    ids.append(bpe.encode(text))
                    size, end = size + len(text), end + 1
                columns = {"ids": pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))}
                if decoded:
                    columns["decoded"] = pa.array([decode_ids(i, bpe.token) for i in ids], pa.binary())
                part = batch.slice(first, end - first)
                kept = [name for name in part.schema.names if name not in columns]
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *columns.values()], [*kept, *columns])
                first = end
        bpe.forget()

    return added


def encode_texts(docs: DataFrame, text_col: str, ranks: str, decoded: bool = False) -> DataFrame:
    """Add the token ids of every text as ``ids`` and, if wanted, the bytes that they decode to as ``decoded``.

    A null or empty text has no ids and no bytes.  Columns of these names are replaced.  ``ranks`` is the path
    of a rank file that every executor can read.  Texts are encoded and handed on a few million
    characters at a time, so memory doesn't depend on how many texts Spark sends at once.
    """
    new = [StructField("ids", ArrayType(IntegerType()))] + ([StructField("decoded", BinaryType())] if decoded else [])
    docs = docs.withColumn(text_col, docs[text_col].cast("string"))
    kept = [f for f in docs.schema.fields if f.name not in {n.name for n in new}]
    return docs.mapInArrow(_encoded(ranks, text_col, decoded), StructType(kept + new))


def decode_ids(ids: np.ndarray, token: dict[int, bytes]) -> bytes:
    return b"".join(map(token.__getitem__, ids.tolist()))


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that token ids stand for; null ids give no bytes."""

    def text(arrays: pd.Series) -> pd.Series:
        token = token_bytes(ranks)
        return arrays.map(lambda ids: decode_ids(ids, token))

    return F.pandas_udf(text, "binary")(F.coalesce(ids, F.array().cast("array<int>")))
