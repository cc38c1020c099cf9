"""Fast exact encoding with a word-level BPE vocabulary kept in a tokenizers JSON file.

The vocabulary lower-cases text, drops white space and marks the last letter of a word.
White space always ends a token, so every run between ASCII white space encodes alone and
is remembered.  Runs of plain letters, digits and signs are cut and merged here; whatever
needs more of Unicode's rules, or holds a special string, goes to the tokenizers library.
"""

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from sluice.llm.byte_bpe import Remembered, merge_by_rank

#: Marks the end of a word inside the merger; the byte occurs in no UTF-8 text.
END = b"\xff"
#: The vocabulary's words, digits and signs, for text without characters beyond Latin letters.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Characters whose class and lower case all Unicode versions agree on: ASCII and Latin letters.
_PLAIN = re.compile("[!-~À-ÖØ-öø-įı-ž]+")
#: A full stop or comma after a letter and before white space is a pre-token of its own.
_SIGNS = re.compile(rb"(?<=[a-z])[.,](?=\s)")


def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies print bytes as characters: most as themselves, the rest from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordBpe:
    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        byte_of, end = _byte_of(), model["end_of_word_suffix"]

        def raw(symbol: str) -> bytes:
            ends = symbol.endswith(end)
            return bytes(byte_of[c] for c in (symbol[:-len(end)] if ends else symbol)) + END * ends

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        order = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        ids = {raw(symbol): i for symbol, i in model["vocab"].items()}

        def alone(token: bytes) -> bool:
            """Whether merging the token's own bytes gives just this token."""
            word, ends = token.removesuffix(END), token.endswith(END)
            if not word:
                return False
            symbols = [word[i:i + 1] for i in range(len(word))]
            symbols[-1] += END * ends
            return len(merge_by_rank(symbols, lambda x, y: order.get((x, y)))) == 1

        #: Tokens proven to encode alone as one token.  Merging by the rank of the joint bytes equals
        #: merging by the listed pairs for exactly these, so no other may take part.
        proven = [t for t in ids if alone(t)]
        size = lambda t: len(t.removesuffix(END))
        rank = {raw(a) + raw(b): i for i, (a, b) in enumerate(pairs)}
        proven.sort(key=lambda t: (size(t) > 1, t.endswith(END) if size(t) == 1 else rank[t]))
        base = [bytes([b]) for b in range(256) if bytes([b]) not in ids]
        proven = base + proven
        self.merger = tiktoken.Encoding("words", pat_str=".", special_tokens={},
                                        mergeable_ranks={t: i for i, t in enumerate(proven)})
        self.id_of = [ids.get(t) for t in proven]
        #: Whole words, as lower-case UTF-8, that are one token.
        self.whole = {t[:-1] for t in proven if t.endswith(END) and size(t)}

    def pieces(self, run: str) -> list[str] | None:
        """The pre-tokens of a run without white space, or None where only the library knows them."""
        if "<|" in run or not _PLAIN.fullmatch(run):
            return None
        return _PIECES.findall(run.lower())

    def merge(self, piece: str) -> list[int]:
        """Token ids of one pre-token."""
        return [self.id_of[i] for i in self.merger._encode_single_piece(piece.encode() + END)]

    def with_library(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    return WordBpe(path)


def separate(text: bytes) -> list[bytes]:
    """Runs of a UTF-8 text that encode alone."""
    if b"<|" not in text:  # special strings are matched before lower-casing
        text = _SIGNS.sub(rb" \g<0>", text.lower())  # fewer distinct runs to remember
    return text.split()


class Encoder:
    """Encodes whole texts to uint32 ids and remembers the runs it has seen."""

    def __init__(self, path: str):
        self.bpe = load(path)
        self.runs = Remembered(self._run, 400_000)

    def _run(self, run: bytes) -> bytes:
        text = run.decode()
        pieces = self.bpe.pieces(text)
        ids = self.bpe.with_library(text) if pieces is None else [i for p in pieces for i in self.bpe.merge(p)]
        return np.array(ids, np.uint32).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.runs.__getitem__, separate(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
