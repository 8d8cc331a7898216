"""Toxicity of texts by a support vector machine over a string kernel.

The kernel compares two strings by the letter triples they share, in order but
not necessarily side by side: each triple counts less the more letters it
reaches over. So ``idiot``, ``id-i*ot``, ``i d i o t`` and ``idxiot`` stay close
to each other. The machine is trained on strings from labelled sentences, in
the space spanned by a few landmark strings (Nyström approximation). Its
decision is linear in the triples, so it folds into one weight per triple, and
scoring a corpus is a pass of table lookups. A text is as toxic as its most
toxic string.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from staylens.llm.words import BLOCK_BYTES, text_blocks
from staylens.sources.tables import read_table

TRAINING_ROWS = 3000  # labelled documents of each class that the machine is fitted on
DECAY = 0.75  # weight of a triple per letter it reaches over
REACH = 5  # letters after its first within which a triple must end
LANDMARKS = 160
MORE_OFTEN = 10  # times as many of the toxic texts as of the clean ones have a toxic string
CLASSES = 64

_STEPS = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]


def _classes() -> np.ndarray:
    """Letter class of each byte; digits stand for the letters they resemble, other ASCII is no letter."""
    table = np.zeros(256, np.uint8)
    for i in range(26):
        table[ord("a") + i] = table[ord("A") + i] = 1 + i
    for digit, letter in zip("013457", "oieast"):
        table[ord(digit)] = table[ord(letter)]
    table[0x80:] = 27 + np.arange(128) % (CLASSES - 27)
    return table


_CLASSES = _classes()
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def strings_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of a block of texts, where its strings begin in them, and each string's text.

    White space ends a string, other signs inside it are skipped, and single
    letters in a row are one string.
    """
    space = _IS_SPACE[data]
    gap = np.zeros(len(data), np.int32)
    gap[space] = 1
    gap[bounds[:-1][bounds[:-1] < len(data)]] = 1
    token = np.cumsum(gap, dtype=np.int32)
    letters = _CLASSES[data]
    at = np.flatnonzero(letters)
    if not len(at):
        return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.diff(token[at], prepend=-1))
    text = np.searchsorted(bounds, at[starts], "right") - 1
    single = np.diff(np.append(starts, len(at))) == 1
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    return letters[at].astype(np.int32), starts[~joined], text[~joined]


def _triples(letters: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of steps: first letters of the triples within a string, their codes and weight."""
    ends = np.repeat(np.append(starts[1:], len(letters)), np.diff(np.append(starts, len(letters))))
    for a, b in _STEPS:
        first = np.flatnonzero(np.arange(b, len(letters) + b) < ends)
        yield first, (letters[first] * CLASSES + letters[first + a]) * CLASSES + letters[first + b], DECAY**b


def _norms(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Length of each string's triple vector if no triple occurs twice; 1 for strings without any."""
    sizes = np.diff(np.append(starts, len(letters)))
    total = sum(np.maximum(sizes - b, 0) * DECAY ** (2 * b) for _, b in _STEPS)
    return np.sqrt(np.where(total > 0, total, 1.0))


class Landmarks:
    """Triple vectors of the landmark strings, over the triples that any of them has."""

    def __init__(self, strings: list[str]) -> None:
        letters, starts = _encode(strings)
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(letters))))
        parts = [(owner[first], codes, np.full(len(codes), weight)) for first, codes, weight in _triples(letters, starts)]
        owners, codes, weights = map(np.concatenate, zip(*parts))
        self.codes, column = np.unique(codes, return_inverse=True)
        self.vectors = np.zeros((len(self.codes), len(starts)), np.float32)
        np.add.at(self.vectors, (column, owners), weights)
        self.vectors /= _norms(letters, starts)
        self._row = np.full(CLASSES**3, -1, np.int32)
        self._row[self.codes] = np.arange(len(self.codes))

    def similarity(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The kernel of each string with each landmark."""
        out = np.zeros((len(starts), self.vectors.shape[1]), np.float32)
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(letters))))
        for first, codes, weight in _triples(letters, starts):
            row = self._row[codes]
            shared = row >= 0
            owners = owner[first[shared]]
            if len(owners):
                begins = np.flatnonzero(np.diff(owners, prepend=-1))
                out[owners[begins]] += np.add.reduceat(self.vectors[row[shared]], begins, axis=0) * np.float32(weight)
        return out / _norms(letters, starts)[:, None]


def _fit_svm(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Linear machine with squared hinge loss, both classes weighing the same (last weight: bias).

    Newton's method: solve for the rows inside the margin until they stay the same.
    """
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    y = np.where(toxic, 1.0, -1.0)
    weight = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    active, w = np.ones(len(y), bool), np.zeros(x.shape[1])
    for _ in range(30):
        xa = x[active] * weight[active, None]
        w = np.linalg.solve(xa.T @ x[active] + ridge / len(w) * np.eye(len(w)), xa.T @ y[active])
        margin = y * (x @ w) < 1
        if (margin == active).all():
            break
        active = margin
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per letter triple, the bias, and the slope and offset that turn a decision into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def decide(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Decision value of each string: above 0 toxic."""
        if not len(starts):
            return np.zeros(0)
        sums = np.zeros(len(letters), np.float32)
        for first, codes, weight in _triples(letters, starts):
            sums[first] += self.weights[codes] * np.float32(weight)
        return np.add.reduceat(sums, starts) / _norms(letters, starts) + self.bias

    def decide_texts(self, texts: pa.Array) -> np.ndarray:
        """The highest decision value among each text's strings, -1 at least."""
        out = np.full(len(texts), -1.0)
        for row, data, bounds in text_blocks(texts):
            at = 0
            while at < len(data):  # a longer text is read in pieces that end with white space
                to = len(data)
                if len(bounds) == 2 and to - at > BLOCK_BYTES:
                    spaces = np.flatnonzero(_IS_SPACE[data[at + BLOCK_BYTES :]])
                    to = at + BLOCK_BYTES + int(spaces[0]) if len(spaces) else to
                inner = bounds if len(bounds) > 2 else np.array([0, to - at])
                letters, starts, text = strings_of(data[at:to], inner)
                np.maximum.at(out, row + text, self.decide(letters, starts))
                at = to
        return out

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.decide_texts(texts) + self.offset)))


def _encode(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer("\n".join(strings).encode(), np.uint8)
    letters, starts, _ = strings_of(data, np.array([0, len(data)]))
    return letters, starts


def _strings(text: str) -> list[str]:
    """Strings of three letters or more, as :func:`strings_of` sees them."""
    words = ("".join(filter(str.isalpha, word)) for word in text.lower().split())
    return [word for word in words if len(word) > 2]


def telling_strings(toxic: list[list[str]], clean: Counter, clean_texts: int) -> list[str]:
    """Strings that toxic texts use in many different places and clean texts (``clean``: in how many) hardly ever.

    Places differ if another string comes before: copies of a text count once.
    So many places are asked for that not one string of the toxic texts would
    reach the number by chance. A quoted insult or a wrong label does not clear a
    string: it may be in clean texts if toxic ones have it ``MORE_OFTEN``, and
    if chance would not deal it out like that. The most widely used comes first.
    """
    before: dict[str, set[str]] = {}
    for words in toxic:
        for previous, word in zip(["", *words], words):
            before.setdefault(word, set()).add(previous)
    least = 3 + int(np.log(len(before) + 1) / np.log(4))
    texts = Counter(word for words in toxic for word in set(words))
    share = len(toxic) / max(len(toxic) + clean_texts, 1)

    def tells(word: str, places: int) -> bool:
        if word not in clean:
            return True
        n, k = min(texts[word], places), clean[word]
        ways = lgamma(n + k + 1) - lgamma(n + 1) - lgamma(k + 1)
        by_chance = ways + n * log(share) + log(64 * len(before))
        return n * clean_texts >= MORE_OFTEN * k * len(toxic) and by_chance < 0

    found = [(len(places), word) for word, places in before.items() if len(places) >= least and tells(word, len(places))]
    return [word for _, word in sorted(found, key=lambda x: (-x[0], x[1]))]


def disguised(string: str) -> list[str]:
    """The string with one letter put in at every inner place, as people do to slip past word lists."""
    return [string[:at] + "xaoe"[at % 4] + string[at:] for at in range(1, len(string))]


def fit(texts: list[str], toxic: list[bool], rounds: int = 3) -> ToxicityModel:
    """Fit the machine on labelled texts.

    Of a toxic text, those strings are toxic that tell it from the clean ones;
    all other strings of a clean text are clean; after each round the machine adds
    the toxic texts' own strings that it recognises, and the clean strings that
    it mistakes, and is fitted anew. With one class alone the model finds
    nothing toxic.
    """
    distinct = sorted(set(zip(texts, toxic)))
    clean = Counter(w for text, bad in distinct if not bad for w in set(_strings(text)))
    bad_texts = [_strings(text) for text, bad in distinct if bad]
    seeds = telling_strings(bad_texts, clean, len(distinct) - len(bad_texts))
    for seed in seeds:
        clean.pop(seed, None)
    if not seeds or not clean:
        return ToxicityModel(np.zeros(CLASSES**3, np.float32), -1.0, 4.0)
    common = [w for w, _ in sorted(clean.items(), key=lambda x: (-x[1], x[0]))]
    unseen = sorted({w for words in bad_texts for w in words if w not in clean})
    seen_clean = set(common)
    variants = [v for seed in seeds[: LANDMARKS // 4] for v in disguised(seed) if v not in seen_clean]
    positive, negative, hard = seeds + variants, common[:4000], common[: LANDMARKS // 4]
    encoded_common, encoded_unseen = _encode(common), _encode(unseen)
    for _ in range(rounds):
        landmarks = Landmarks(list(dict.fromkeys(seeds[: LANDMARKS - len(hard)] + hard)))
        values, axes = np.linalg.eigh((landmarks.vectors.T @ landmarks.vectors).astype(np.float64))
        kept = values > 1e-4 * values[-1]
        whiten = axes[:, kept] / np.sqrt(values[kept])
        strings = positive + negative
        w = _fit_svm(landmarks.similarity(*_encode(strings)) @ whiten, np.arange(len(strings)) < len(positive))
        weights = np.zeros(CLASSES**3, np.float32)
        weights[landmarks.codes] = landmarks.vectors @ (whiten @ w[:-1])
        model = ToxicityModel(weights, float(w[-1]))
        worst = np.argsort(-model.decide(*encoded_common), kind="stable")[:1000]
        hard = [common[i] for i in worst[: LANDMARKS // 4]]
        negative = list(dict.fromkeys(negative + [common[i] for i in worst]))
        recognised = model.decide(*encoded_unseen)
        positive = list(dict.fromkeys(seeds + variants + [u for u, d in zip(unseen, recognised) if d > 0.5]))
    # the probability is one half at the cut that separates both classes best
    top, labels = model.decide_texts(pa.array(texts, pa.string())), np.array(toxic)
    order = np.argsort(top, kind="stable")
    missed = np.cumsum(np.r_[0, labels[order]]) / labels.sum()
    false = 1 - np.cumsum(np.r_[0, ~labels[order]]) / (~labels).sum()
    best = int(np.argmin((missed + false)[1:-1])) + 1
    cut = (top[order[best - 1]] + top[order[best]]) / 2
    slope = 6 / max(np.median(top[labels]) - np.median(top[~labels]), 0.1)
    return ToxicityModel(model.weights, model.bias, slope, -slope * cut)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """``docs`` with a column of toxicity scores from 0 to 1.

    One row per input row. Null and empty texts get the lowest score. A column
    already named ``output`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score_texts(texts))

    return docs.withColumn(output, score(F.col(text)))


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = TRAINING_ROWS) -> list:
    """At most ``rows`` labelled texts of each class, the same ones on every run.

    Labels are picked by a hash of their id; only those ids meet the documents.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for c in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]))  # 2 * rows ids at most
    return docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").orderBy("doc_id", "toxic").collect()


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether it was held out of training, its score, and the verdict at one half."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = labelled_sample(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    model = fit([r.text for r in rows], [r.toxic == 1 for r in rows])
    return score_toxicity(docs, model, output="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
