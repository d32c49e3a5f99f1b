"""A quality classifier for texts whose every decision can be read from tables.

The score is a sum of table entries: one table per text feature, and one per pair of
features that matter together. Small trees learn the tables in turn, feature by
feature, each on what the others leave unexplained.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.shipping import ship_by_value
from courselake.llm.contamination import text_words

#: Labelled documents the model learns from at most; their ids are broadcast and their features reach the driver.
MAX_TRAINING_ROWS = 50_000
#: Documents whose score is below this are rejected.
ACCEPT_FROM = 0.3
FEATURES = ["words", "word_length", "distinct_words", "repeated_neighbours", "top_word", "upper", "digits", "symbols",
            "sentence_ends", "exclamations", "bars", "non_ascii", "white_space", "lines", "repeated_lines",
            "long_words", "one_letter_words", "shouted_words"]
_UPPER_WORD = re.compile(rb"\b[A-Z]{2,}\b")


def text_features(text: bytes | None) -> list[float]:
    """Statistics of one whole text, in the order of ``FEATURES``; null counts as empty."""
    text = text or b""
    words, size = text_words(text), max(1, len(text))
    count, n = Counter(words), max(1, len(words))
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = text.split(b"\n")
    symbols = by_byte[33:48].sum() + by_byte[58:65].sum() + by_byte[91:97].sum() + by_byte[123:127].sum()
    lengths = Counter(map(len, words))
    return [np.log1p(len(words)), sum(k * v for k, v in lengths.items()) / n, len(count) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n, max(count.values(), default=0) / n,
            by_byte[65:91].sum() / size, by_byte[48:58].sum() / size, symbols / size,
            (by_byte[46] + by_byte[63]) / n, by_byte[33] / n, by_byte[124] / n, by_byte[128:].sum() / size,
            (by_byte[9:14].sum() + by_byte[32]) / size, len(lines) / n, 1 - len(set(lines)) / len(lines),
            sum(v for k, v in lengths.items() if k > 14) / n, lengths[1] / n, len(_UPPER_WORD.findall(text)) / n]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features and pairs of them; their sum is the log-odds of label 1."""

    bins: int = 32
    rounds: int = 200
    pair_rounds: int = 60
    pairs: int = 6
    rate: float = 0.1
    edges: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], 1)

    def slots(self, b: np.ndarray, of: tuple[int, ...]) -> np.ndarray:
        """The place of every row in the table of one feature or of a pair."""
        return b[:, of[0]] if len(of) == 1 else b[:, of[0]] * self.bins + b[:, of[1]]

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from feature rows ``x`` and labels ``y`` (0 or 1); no rows give an even score."""
        if not len(y):
            x = np.zeros((1, x.shape[1]))
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        rate = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(rate / (1 - rate)))
        if not len(y):
            return self
        b, score = self.binned(x), np.full(len(y), self.base)
        score = self.boost(b, y, score, [(i,) for i in range(x.shape[1])], self.rounds)
        gradient, weight = self.gradient(y, score)
        gains = {pair: self.tree(gradient, weight, self.slots(b, pair), pair)[1] for pair in combinations(range(x.shape[1]), 2)}
        self.boost(b, y, score, sorted(gains, key=gains.get, reverse=True)[:self.pairs], self.pair_rounds)
        return self

    def boost(self, b: np.ndarray, y: np.ndarray, score: np.ndarray, terms: list[tuple[int, ...]], rounds: int) -> np.ndarray:
        """Give every term one small tree per round, in turn."""
        slots = {term: self.slots(b, term) for term in terms}
        for _ in range(rounds):
            for term in terms:
                step = self.rate * self.tree(*self.gradient(y, score), slots[term], term)[0]
                self.tables[term] = self.tables.get(term, 0) + step
                score = score + step[slots[term]]
        return score

    @staticmethod
    def gradient(y: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return y - p, p * (1 - p)

    def tree(self, gradient: np.ndarray, weight: np.ndarray, slots: np.ndarray, term: tuple[int, ...]) -> tuple[np.ndarray, float]:
        """A tree of at most four leaves over one term's bins, as a table, and its gain.

        A pair is split by its first feature, then each side by its second.
        """
        size = self.bins ** len(term)
        g, h = np.bincount(slots, gradient, size), np.bincount(slots, weight, size)
        if len(term) == 1:
            cut, _ = best_cut(g, h)
            parts = [best_leaves(g[:cut], h[:cut]), best_leaves(g[cut:], h[cut:])]
            return np.concatenate([table for table, _ in parts]), sum(gain for _, gain in parts)
        g, h = g.reshape(self.bins, self.bins), h.reshape(self.bins, self.bins)
        options = []
        for cut in range(1, self.bins, 4):
            low, high = best_leaves(g[:cut].sum(0), h[:cut].sum(0)), best_leaves(g[cut:].sum(0), h[cut:].sum(0))
            options.append((low[1] + high[1], cut, low[0], high[0]))
        gain, cut, low, high = max(options, key=lambda o: o[:2])
        return np.concatenate([np.tile(low, cut), np.tile(high, self.bins - cut)]), gain

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each feature row."""
        b = self.binned(x)
        total = np.full(len(b), self.base) + sum(table[self.slots(b, term)] for term, table in self.tables.items())
        return 1 / (1 + np.exp(-total))


def best_cut(g: np.ndarray, h: np.ndarray, smooth: float = 5.0) -> tuple[int, float]:
    """Where to split a row of bins in two, and the gain of both sides."""
    if len(g) < 2:
        return len(g), float(g.sum() ** 2 / (h.sum() + smooth))
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g ** 2 / (left_h + smooth) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + smooth)
    return int(np.argmax(gain)) + 1, float(gain.max())


def best_leaves(g: np.ndarray, h: np.ndarray, smooth: float = 5.0) -> tuple[np.ndarray, float]:
    """Two leaf values spread over a row of bins, and their gain."""
    cut, gain = best_cut(g, h, smooth)
    low = g[:cut].sum() / (h[:cut].sum() + smooth)
    high = g[cut:].sum() / (h[cut:].sum() + smooth)
    return np.where(np.arange(len(g)) < cut, low, high), gain


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Learn from at most ``max_rows`` labelled documents, picked by a hash of their id.

    Rows with a null id, text or label teach nothing.
    """
    picked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    picked = picked.orderBy(F.xxhash64("id"), "label").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).dropna()

    @F.pandas_udf("array<double>")
    def features(text: pd.Series) -> pd.Series:
        return text.map(text_features)

    # max_rows bounds what is broadcast.
    rows = texts.join(F.broadcast(picked), "id").select("id", "label", features("text").alias("x")).limit(2 * max_rows).toPandas()
    rows = rows.sort_values(["id", "label"])  # the same model whatever the order of arrival
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return AdditiveModel().fit(x, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good; null texts count as empty."""
    # Plain values: workers unpickle them without this package.
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        x = np.array([text_features(t) for t in text], float).reshape(-1, len(FEATURES))
        return pd.Series(AdditiveModel(**shared.value).score(x))

    return docs.withColumn(score_col, score(F.col(text_col).cast("binary")))


ship_by_value(__name__)
