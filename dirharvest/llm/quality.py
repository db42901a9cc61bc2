"""Document quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins, and the model is one table of scores per feature plus one per chosen pair of
features. Training cycles through the tables; each turn fits a shallow tree to the remaining error over a table's
bins and adds a fraction of it, so that correlated features share the credit. A text's score is the sum of
the entries that its bins select.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirharvest.llm.sampling import sample_per_label

FEATURES = ("log_bytes", "log_words", "word_length", "longest_word", "upper_share", "digit_share", "symbol_share",
            "mark_share", "stop_share", "lines_per_word", "distinct_share", "top_word_share", "repeated_line_share",
            "plain_word_share")
SYMBOLS = b"#*$%&|<>{}[]\\/=+_~^@"
MARKS = b"!?:;\"'()-"


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for a whole text; a null text counts as empty."""
    data = (text or "").encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    counts = Counter(words)
    bytes_, n_words = max(1, len(data)), max(1, len(words))
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = lambda group: float(kinds[list(group)].sum()) / bytes_
    return [np.log1p(len(data)), np.log1p(len(words)), sum(map(len, words)) / n_words, max(map(len, words), default=0),
            share(range(65, 91)), share(range(48, 58)), share(SYMBOLS), share(MARKS), share(b".,"),
            len(lines) / n_words, len(counts) / n_words, max(counts.values(), default=0) / n_words,
            1 - len(set(lines)) / max(1, len(lines)),
            sum(n for word, n in counts.items() if word.isalpha() or not word.isascii()) / n_words]


@dataclass
class AdditiveModel:
    """Bin edges per feature, score tables per feature and per pair of features, and a constant."""

    edges: list[np.ndarray]
    constant: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.constant)
        for columns, table in self.tables.items():
            total += table[tuple(bins[:, c] for c in columns)]
        return 1 / (1 + np.exp(-total))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int, smoothing: float) -> np.ndarray:
    """Leaf values, per cell of a one- or two-dimensional table, of a tree that splits the cells ``depth`` times."""
    value = gradient.sum() / (weight.sum() + smoothing)
    if depth == 0 or gradient.size == 1:
        return np.full(gradient.shape, value)
    best, cut = gradient.sum() ** 2 / (weight.sum() + smoothing) + 1e-9, None
    for axis in range(gradient.ndim):
        other = tuple(a for a in range(gradient.ndim) if a != axis)
        g, w = np.cumsum(gradient.sum(axis=other))[:-1], np.cumsum(weight.sum(axis=other))[:-1]
        gain = g ** 2 / (w + smoothing) + (gradient.sum() - g) ** 2 / (weight.sum() - w + smoothing)
        if len(gain) and gain.max() > best:
            best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is None:
        return np.full(gradient.shape, value)
    axis, at = cut
    halves = [_shallow_tree(g, w, depth - 1, smoothing)
              for g, w in zip(np.split(gradient, [at], axis), np.split(weight, [at], axis))]
    return np.concatenate(halves, axis)


def fit(features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 300, rate: float = 0.1,
        pairs: int = 8, pair_bins: int = 8, smoothing: float = 2.0) -> AdditiveModel:
    """Cyclic boosting of the single tables, then of the ``pairs`` tables that explain most of what is left."""
    edges = [np.unique(np.quantile(features[:, i], np.linspace(0, 1, bins + 1)[1:-1])) for i in range(features.shape[1])]
    base = np.clip(labels.mean(), 0.01, 0.99)
    model = AdditiveModel(edges, float(np.log(base / (1 - base))), {})
    place, total = model.bins(features), np.full(len(labels), model.constant)
    shape = [len(e) + 1 for e in edges]

    def boost(columns: tuple[int, ...], depth: int) -> float:
        """One turn of one table; returns how much it moved the scores."""
        size = tuple(shape[c] for c in columns)
        cell = np.ravel_multi_index(tuple(place[:, c] for c in columns), size)
        chance = 1 / (1 + np.exp(-total))
        gradient = np.bincount(cell, labels - chance, np.prod(size)).reshape(size)
        weight = np.bincount(cell, chance * (1 - chance), np.prod(size)).reshape(size)
        step = rate * _shallow_tree(gradient, weight, depth, smoothing)
        model.tables[columns] = model.tables.get(columns, 0) + step
        total[:] += step.ravel()[cell]
        return float((step.ravel()[cell] ** 2).sum())

    for _ in range(rounds):
        for column in range(len(edges)):
            boost((column,), depth=2)
    strength = {}
    for columns in combinations(range(len(edges)), 2):
        before = total.copy()
        strength[columns] = boost(columns, depth=2)
        del model.tables[columns]
        total[:] = before
    chosen = sorted(strength, key=strength.get, reverse=True)[:pairs]
    for _ in range(rounds // 4):
        for columns in chosen:
            boost(columns, depth=3)
    return model


def features(text: Column) -> Column:
    """``FEATURES`` of each text, as an array."""
    @F.pandas_udf("array<double>")
    def of_texts(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    return of_texts(text)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", docs_per_label: int = 10_000,
          id_column: str = "doc_id", text_column: str = "text") -> AdditiveModel:
    """A model of the 0/1 column ``label`` from about ``docs_per_label`` labelled documents of each value.

    Documents without a label and labels without a document are left out. Only features of the sample reach the
    driver. Without any labelled document the model gives 0.5 to every text.
    """
    wanted = labels.where(F.col(label).isin(0, 1)).select(F.col(id_column), F.col(label).cast("int").alias("label"))
    sample = F.broadcast(sample_per_label(wanted, "label", docs_per_label, id_column))  # bounded by docs_per_label
    rows = docs.select(id_column, text_column).join(sample, id_column).select(
        F.col("label"), features(F.col(text_column)).alias("features")).toPandas()
    if rows.empty:
        return AdditiveModel([np.zeros(0)] * len(FEATURES), 0.0, {})
    return fit(np.stack(rows["features"]), rows["label"].to_numpy(float))


def score(text: Column, model: AdditiveModel) -> Column:
    """Probability of label 1 for each text, empty and null texts included."""
    @F.pandas_udf("double")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([text_features(t) for t in texts], float).reshape(len(texts), len(FEATURES))
            yield pd.Series(model.probability(found))

    # evaluated once, even where a later filter reads the score
    return of_texts.asNondeterministic()(text)
