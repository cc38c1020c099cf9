"""Language identification with a linear-chain conditional random field.

Every word gets a probability for each language from its affixes, its character n-grams and
whether it is a frequent word of that language, together with its neighbours through learned
transitions.  A text that switches languages is thus labelled word by word; its own language
is the one with the largest share of all words.

Training is bounded: whole texts of a sample of labelled rows, cut into stretches and spliced
with stretches of other languages, so that the transitions learn how rarely languages switch.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.byte_bpe import REMEMBERED

#: Labelled texts that the model is fitted on, for each language, about.
SAMPLE_TEXTS = 120
#: Characters of the longest text that the model learns from.
SAMPLE_CHARS = 200_000
#: Words per chain.  Longer texts are labelled in several chains, each over its whole stretch.
CHAIN = 64
FEATURES = 1 << 16
LEXICON_WORDS = 400
#: Texts whose words are held and labelled together.
TEXTS_AT_ONCE = 200
UNDETERMINED = "und"
#: A text of so many different words fits no learned language when less than this share of its words are frequent ones of a language.
#: About half of the words of held-out prose are; short menus, lists of names and repeated lines may hold none, and stay.
JUDGED_WORDS, LEAST_FREQUENT = 100, 0.01

_WORD = re.compile(r"[^\W\d_]+")


def words(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    return _WORD.findall(text.lower())


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in a row, and how many each word has.

    They are the n-grams of two and three characters, edges included, and the affixes of
    three letters, which stand at one edge only; shorter affixes are n-grams with an edge.
    """
    text = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    word = np.repeat(np.arange(len(words)), sizes)
    found, owner = [], []
    for n in (2, 3, 4):
        grams = np.full(len(text) - n + 1, n, np.uint64)
        for k in range(n):
            grams = (grams ^ text[k:len(text) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(29)
        inside = word[:len(grams)] == word[n - 1:]
        if n == 4:
            inside &= (text[:len(grams)] == ord("<")) | (text[n - 1:] == ord(">"))
        found.append(grams[inside] % np.uint64(FEATURES))
        owner.append(word[:len(grams)][inside])
    owner, found = np.concatenate(owner), np.concatenate(found).astype(np.int64)
    return found[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


def _chains(scores: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Lay the words of all texts out in chains: indices (chains, CHAIN) and which of them are words."""
    starts, ends = [], []
    at = 0
    for n in sizes:
        cuts = range(at, at + n, CHAIN)
        starts += cuts
        ends += [min(c + CHAIN, at + n) for c in cuts]
        at += n
    starts, ends = np.array(starts, np.int64), np.array(ends, np.int64)
    index = starts[:, None] + np.arange(CHAIN)
    return np.minimum(index, len(scores) - 1), index < ends[:, None]


def forward_backward(scores: np.ndarray, transitions: np.ndarray, sizes: list[int], pairs: bool = False):
    """Probability of every label for every word, given its whole chain.

    ``scores`` (words, labels) and ``transitions`` (from, to) are logarithms.  With ``pairs``,
    also the expected transitions, and the logarithm of the normalizer summed over chains.
    """
    index, real = _chains(scores, sizes)
    peak = scores.max(axis=1, keepdims=True)
    local = np.exp(scores - peak)[index]
    local[~real] = 1
    step = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(local), np.empty_like(local)
    scale = np.empty(real.shape)
    now = local[:, 0]
    for t in range(CHAIN):
        if t:
            moved = (now @ step) * local[:, t]
            now = np.where(real[:, t, None], moved, now)
        scale[:, t] = now.sum(axis=1)
        now = now / scale[:, t, None]
        forward[:, t] = now
    now = np.ones_like(now)
    backward[:, -1] = now
    for t in range(CHAIN - 1, 0, -1):
        moved = (local[:, t] * now) @ step.T
        now = np.where(real[:, t, None], moved, now)
        now = now / now.sum(axis=1, keepdims=True)
        backward[:, t - 1] = now
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    chance = both[real]
    if not pairs:
        return chance
    a, b = forward[:, :-1][real[:, 1:]], (local * backward)[:, 1:][real[:, 1:]]
    joint = a[:, :, None] * step * b[:, None, :]
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    moves = real[:, 1:].sum()
    return chance, joint.sum(axis=0), np.log(scale).sum() + peak.sum() + moves * transitions.max()


class LanguageModel:
    def __init__(self, languages: list[str], weights: np.ndarray, transitions: np.ndarray, lexicon: dict[str, np.ndarray]):
        self.languages, self.weights, self.transitions, self.lexicon = languages, weights, transitions, lexicon
        self.scores: dict[str, bytes] = {}

    def __getstate__(self):
        return self.languages, self.weights, self.transitions, self.lexicon

    def __setstate__(self, state):
        self.__init__(*state)

    def _learn(self, words: list[str]) -> None:
        """Remember the words' scores."""
        if len(self.scores) + len(words) > REMEMBERED:
            self.scores.clear()
        feature, sizes = features(words)
        scores = np.add.reduceat(self.weights[feature], np.cumsum(sizes) - sizes).astype(np.float32)
        for word, score in zip(words, scores):
            known = self.lexicon.get(word)
            self.scores[word] = (score if known is None else score + known).tobytes()

    def label(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For every text given as words, the probabilities of each language for each word."""
        if not self.languages:
            return [np.zeros((len(text), 0), np.float32) for text in texts]
        used = set().union(*texts)
        if new := [w for w in used if w not in self.scores]:
            if len(self.scores) + len(new) > REMEMBERED:
                new = list(used)
            self._learn(new)
        joined = b"".join([self.scores[w] for text in texts for w in text])
        scores = np.frombuffer(joined, np.float32).reshape(-1, len(self.languages))
        if not len(scores):
            return [scores for _ in texts]
        sizes = [len(t) for t in texts]
        return np.split(forward_backward(scores, self.transitions, sizes), np.cumsum(sizes)[:-1])


def fit(texts: list[str], languages: list[str], passes: int = 25, seed: int = 7) -> LanguageModel:
    """Fit the model to whole texts and their languages."""
    names = sorted(set(languages))
    labels = {name: i for i, name in enumerate(names)}
    stretches, random = [], np.random.default_rng(seed)
    seen = [Counter() for _ in names]
    for text, language in zip(texts, languages):
        own = words(text)
        seen[labels[language]].update(own)
        at = 0
        while at < len(own):  # stretches of 10 to 200 words
            n = int(random.integers(10, 200))
            stretches.append((own[at:at + n], labels[language]))
            at += n
    if not stretches:
        return LanguageModel(names, np.zeros((FEATURES, len(names)), np.float32), np.zeros((len(names),) * 2), {})
    order = random.permutation(len(stretches))
    sequence = [w for i in order for w in stretches[i][0]]
    truth = np.concatenate([np.full(len(stretches[i][0]), stretches[i][1]) for i in order])
    frequent = {w for c in seen for w, _ in c.most_common(LEXICON_WORDS)}
    kinds = {w: i for i, w in enumerate(dict.fromkeys(sequence))}
    word = np.fromiter((kinds[w] for w in sequence), np.int64, len(sequence))
    # Each frequent word has a weight of its own behind the hashed features.
    extra = {w: FEATURES + i for i, w in enumerate(sorted(frequent))}
    feature, sizes = features(list(kinds))
    feature = np.append(feature, list(extra.values()))
    owner = np.append(np.repeat(np.arange(len(kinds)), sizes), [kinds[w] for w in extra])
    size, k = FEATURES + len(extra), len(names)
    weights, transitions = np.zeros((size, k)), np.zeros((k, k))
    first, second, move = np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(transitions)
    gold = np.zeros((k, k))
    inside = np.arange(1, len(truth)) % CHAIN != 0
    np.add.at(gold, (truth[:-1][inside], truth[1:][inside]), 1)
    sums = lambda at, values, n: np.stack([np.bincount(at, values[:, c], n) for c in range(k)], axis=1)
    for step in range(1, passes + 1):
        scores = sums(owner, weights[feature], len(kinds))
        chance, joint, _ = forward_backward(scores[word], transitions, [len(word)], pairs=True)
        chance[np.arange(len(truth)), truth] -= 1
        slope = sums(feature, sums(word, chance, len(kinds))[owner], size) / len(truth) + 1e-7 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights -= 0.1 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        move = 0.9 * move + 0.1 * (joint - gold) / len(truth)
        transitions -= 20 * move
    lexicon = {w: weights[i].astype(np.float32) for w, i in extra.items()}
    return LanguageModel(names, weights[:FEATURES].astype(np.float32), transitions, lexicon)


def fit_sample(labelled: DataFrame, id_col: str, text_col: str, language_col: str, per_language: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit the model to about ``per_language`` whole texts of every language, chosen by a hash of their id.

    Texts of more than ``SAMPLE_CHARS`` characters aren't learned from, which bounds the sample's size.
    """
    rows = labelled.select(labelled[id_col].alias("id"), labelled[text_col].alias("text"), labelled[language_col].alias("lang")
                           ).where("id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL").where(F.length("text") <= SAMPLE_CHARS)
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    part = F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1_000_000))
    limit = F.lit(0)
    for language, n in sizes.items():
        limit = F.when(F.col("lang") == language, int(1_000_000 * per_language / n) + 1).otherwise(limit)
    sample = sorted((r["text"], r["lang"]) for r in rows.where(part < limit).collect())
    return fit([t for t, _ in sample], [lang for _, lang in sample])


def identify(docs: DataFrame, text_col: str, model: LanguageModel, fits: bool = False) -> Column:
    """The language of every text with its share of the words: struct<lang_pred string, score double>.

    Null texts and texts without a letter are ``und`` with score 0.  With ``fits`` a third field tells whether the
    text is in one of the learned languages at all; short texts get the benefit of the doubt.
    """
    columns = ["lang_pred", "score"] + ["fits"] * fits
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            rows = []
            for k in range(0, len(texts), TEXTS_AT_ONCE):
                part = [words(t) if isinstance(t, str) else [] for t in texts.iloc[k:k + TEXTS_AT_ONCE]]
                for own, chance in zip(part, model.label(part)):
                    if len(own) and model.languages and any(c.isalpha() for w in own for c in w):
                        share = chance.mean(axis=0)
                        foreign = fits and len(set(own)) >= JUDGED_WORDS and sum(w in model.lexicon for w in own) < LEAST_FREQUENT * len(own)
                        rows.append((model.languages[int(share.argmax())], min(1.0, float(share.max())), not foreign))
                    else:
                        rows.append((UNDETERMINED, 0.0, False))
            yield pd.DataFrame([r[:len(columns)] for r in rows], columns=columns)
        model.scores.clear()  # Python workers outlive their task

    return F.pandas_udf(label, "lang_pred string, score double" + ", fits boolean" * fits)(docs[text_col].cast("string"))
