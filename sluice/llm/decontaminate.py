"""Find benchmark passages inside training texts with suffix arrays, and mark affected texts.

Training texts are dealt to shards of bounded size.  A shard sorts its suffixes, leaving out
those that cannot start a match because two neighbouring words stand so in no benchmark item.
Every suffix of the benchmark is then looked up in the sorted suffixes by binary search, and
neighbouring hits join to the longest verbatim match, with its place in the text.

The benchmark is sent to the shards in blocks of bounded size, one pass over the texts each.
"""

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Consecutive words that count as a copy; a shorter item must occur whole.
WINDOW = 13
#: A text is contaminated when at least one word in this many belongs to a copy.
ONE_WORD_IN = 20
#: UTF-8 bytes of benchmark text that are broadcast at a time, about.
BLOCK_BYTES = 8_000_000
#: Words whose suffixes are sorted together, unless one text has more.
SHARD_WORDS = 500_000
_TABLE = 1 << 20

#: Maps A-Z to a-z, keeps digits, a-z and all parts of characters beyond ASCII, and blanks the rest.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class _Numbers(dict):
    """Word numbers from 1 on; unknown words are 0."""

    def __missing__(self, word):
        return 0


def _pair_keys(ids: np.ndarray) -> np.ndarray:
    return (ids[:-1] * 31_337 + ids[1:]) & (_TABLE - 1)


def _suffixes(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` words behind every start, as byte strings that sort like the words."""
    rows = ids[starts[:, None] + np.arange(length)].astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * length}").ravel()


class Benchmark:
    """Suffixes of benchmark items, by the number of words they must match."""

    def __init__(self, items: list[tuple[int, bytes]], window: int = WINDOW):
        self.numbers = _Numbers()
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, text in items:
            own = words(text)
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in own], np.int64)
            if len(ids):
                by_length.setdefault(min(window, len(ids)), []).append((item, ids))
        self.parts = []
        for length, group in by_length.items():
            keys = np.concatenate([_suffixes(ids, np.arange(len(ids) - length + 1), length) for _, ids in group])
            owner = np.concatenate([np.full(len(ids) - length + 1, item) for item, ids in group])
            pairs = np.zeros(_TABLE, bool)
            firsts = np.zeros(len(self.numbers) + 1, bool)
            for _, ids in group:
                pairs[_pair_keys(ids)] = True
                firsts[ids[:len(ids) - length + 1]] = True
            suffixes, at = np.unique(keys, return_inverse=True)
            owned = np.unique(np.stack([at, owner]), axis=1)  # every item once for each suffix
            self.parts.append((length, suffixes, owned[1], np.searchsorted(owned[0], np.arange(len(suffixes) + 1)), pairs, firsts))

    def matches(self, texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
        """For every text, its longest matches: item, first word, words."""
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes + 1)  # an unknown word between texts keeps matches inside them
        ids = np.zeros(ends[-1], np.int64)
        for own, end in zip(texts, ends):
            ids[end - 1 - len(own):end - 1] = np.fromiter(map(self.numbers.__getitem__, own), np.int64, len(own))
        found = [[] for _ in texts]
        for length, suffixes, items, item_at, pairs, firsts in self.parts:
            if length > len(ids):
                continue
            starts = firsts[ids[:len(ids) - length + 1]]
            if length > 1:
                good = np.append(0, np.cumsum(pairs[_pair_keys(ids)]))
                starts &= good[length - 1:] - good[:-length + 1] == length - 1
            starts = np.flatnonzero(starts)
            keys = _suffixes(ids, starts, length)
            order = np.argsort(keys, kind="stable")
            keys, starts = keys[order], starts[order]  # the shard's suffix array
            low, high = np.searchsorted(keys, suffixes, "left"), np.searchsorted(keys, suffixes, "right")
            hit = np.flatnonzero(high > low)
            # One row for each place where a suffix occurs and each item that has this suffix.
            places = [(starts[low[k]:high[k]], items[item_at[k]:item_at[k + 1]]) for k in hit]
            if not places:
                continue
            at = np.concatenate([np.repeat(p, len(i)) for p, i in places])
            item = np.concatenate([np.tile(i, len(p)) for p, i in places])
            order = np.lexsort((at, item))
            at, item = at[order], item[order]
            text = np.searchsorted(ends, at, "right")
            new = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1)))
            for a, b in zip(new, np.append(new[1:], len(at))):
                found[text[a]].append((int(item[a]), int(at[a] - (ends[text[a]] - 1 - sizes[text[a]])), int(b - a - 1 + length)))
        return found


def _with_matches(texts: pd.Series, benchmark: Benchmark) -> pd.DataFrame:
    sizes, matches, shard = [], [], []

    def close():
        matches.extend(benchmark.matches(shard) if shard else [])
        shard.clear()

    held = 0
    for text in texts:
        own = words(text)
        if held and held + len(own) > SHARD_WORDS:
            close()
            held = 0
        shard.append(own)
        sizes.append(len(own))
        held += len(own)
    close()
    return pd.DataFrame({"n_words": sizes, "matches": [
        [{"item_id": i, "start": s, "words": n} for i, s, n in m] for m in matches]})


def _matcher(benchmark: Broadcast):
    def match(texts: pd.Series) -> pd.DataFrame:
        return _with_matches(texts, benchmark.value)

    return F.pandas_udf(match, "n_words long, matches array<struct<item_id:long,start:long,words:long>>")


def _covered(matches: Column) -> Column:
    """Words inside at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["words"]).alias("b"))))
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, none, lambda held, s: F.struct(
        F.greatest(held["end"], s["b"]).alias("end"),
        (held["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(held["end"], s["a"]))).alias("n")), lambda held: held["n"])


def find_matches(docs: DataFrame, text_col: str, benchmark: DataFrame, item_col: str, item_text_col: str,
                 block_bytes: int = BLOCK_BYTES, name: str = "contamination") -> DataFrame:
    """Add a column ``name`` to ``docs``: n_words, n_hit, contaminated and the matches.

    A match is a stretch of a text covered by windows of one item: item_id, start, words.
    Null and empty texts have no words and no match; items without words or without an id are
    left out.  Every input row is returned once, with all its own columns.
    """
    items = benchmark.select(benchmark[item_col].cast("long").alias("item"), benchmark[item_text_col].cast("binary").alias("text")
                             ).where("item IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    text = F.coalesce(docs[text_col].cast("string"), F.lit("")).cast("binary")
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark([(r["item"], bytes(r["text"])) for r in rows]))

        found = _matcher(shared)(text)
        if number:
            found = F.struct(found["n_words"].alias("n_words"), F.concat(F.col(name)["matches"], found["matches"]).alias("matches"))
        docs = docs.withColumn(name, found)
    held = F.col(name)
    n_hit = _covered(held["matches"])
    return docs.withColumn(name, F.struct(held["n_words"].alias("n_words"), n_hit.alias("n_hit"), held["matches"].alias("matches"))) \
        .withColumn(name, held.withField("contaminated", (held["n_hit"] > 0) & (ONE_WORD_IN * held["n_hit"] >= held["n_words"])))
