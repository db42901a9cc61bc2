"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``order`` bytes, with the counts of the bytes that followed.
A byte costs -log2 of its share of the longest known context; when it never followed that context, an escape is
paid and the next shorter context tried, down to a uniform code over all bytes. After training the counts are
frozen. The language with the shortest code for the whole text wins.

Contexts start at the space before a word, so a word's code length does not depend on its neighbours: it is worked
out once per worker and looked up from then on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirharvest.llm.sampling import sample_per_label

UNDETERMINED = "und"
UNIFORM_BITS = 8.0
WORDS_KEPT = 400_000
TEXTS_AT_ONCE = 256
HAS_LETTER = regex.compile(r"\p{L}")


def _grams(words: list[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each context length from 0 to ``order``: packed (context, byte) keys, and the coded positions they belong
    to. A word is coded with the space after it, in contexts that reach back to the space before it.
    """
    data = np.frombuffer(b"".join(b" " + w + b" " for w in words), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    depth = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    key = data.copy()
    yield key[depth > 0], np.flatnonzero(depth > 0)
    for length in range(1, order + 1):
        key[length:] |= data[:-length] << np.uint64(8 * length)
        yield key[depth >= length], np.flatnonzero(depth >= length)


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` in ``sorted_keys``, and which of them are there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


@dataclass
class ContextTrees:
    """Frozen statistics of all languages. Per context length: known (context, byte) keys with their full code length
    in bits, and known contexts with the cost of an escape; one column per language."""

    languages: list[str]
    bits: list[tuple[np.ndarray, np.ndarray]]
    escapes: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def freeze(cls, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> "ContextTrees":
        """``counts``: per context length, the arrays key, language number and count."""
        trees = cls(languages, [], [])
        for length, (keys, language, count) in enumerate(counts):
            known, row = np.unique(keys, return_inverse=True)
            seen = np.zeros((len(known), len(languages)))
            seen[row, language] = count
            contexts, of = np.unique(known >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            every = np.maximum(total + kinds, 1)
            escape = np.where(kinds > 0, -np.log2(np.maximum(kinds, 1) / every), 0.0)
            shorter = (trees.cost(length - 1, known & np.uint64((1 << 8 * length) - 1)) if length
                       else np.full(seen.shape, UNIFORM_BITS))
            bits = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / every[of]), escape[of] + shorter)
            trees.bits.append((known, bits.astype(np.float32)))
            trees.escapes.append((contexts, escape.astype(np.float32)))
        return trees

    def cost(self, length: int, keys: np.ndarray) -> np.ndarray:
        """Bits per key and language, for keys with contexts of ``length`` bytes."""
        known, bits = self.bits[length]
        at, found = _find(known, keys)
        out = np.zeros((len(keys), len(self.languages)), np.float32)
        out[found] = bits[at[found]]
        if not found.all():
            missing = keys[~found]
            contexts, escapes = self.escapes[length]
            at, seen = _find(contexts, missing >> np.uint64(8))
            paid = np.where(seen[:, None], escapes[at] if len(escapes) else 0, 0)
            shorter = (self.cost(length - 1, missing & np.uint64((1 << 8 * length) - 1)) if length else UNIFORM_BITS)
            out[~found] = paid + shorter
        return out

    def word_bits(self, words: list[bytes]) -> np.ndarray:
        """Code length of each word in each language."""
        order = len(self.bits) - 1
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        total = np.zeros((int(sizes.sum()), len(self.languages)), np.float32)
        levels = list(_grams(words, order))
        for length, (keys, positions) in enumerate(levels):
            # the longest context that a position has within its word
            last = ~np.isin(positions, levels[length + 1][1], assume_unique=True) if length < order else slice(None)
            total[positions[last]] = self.cost(length, keys[last])
        return np.add.reduceat(total, np.cumsum(sizes) - sizes, axis=0)


class WordCosts(dict):
    """Row numbers of words in a growing table of code lengths."""

    def __init__(self, trees: ContextTrees):
        super().__init__()
        self.trees = trees
        self.table = np.zeros((0, len(trees.languages)), np.float32)

    def __missing__(self, word: bytes) -> int:
        self[word] = row = len(self)
        return row

    def bits(self, texts: Iterable[str]) -> np.ndarray:
        """Code length of each text in each language."""
        if len(self) > WORDS_KEPT:
            self.clear()
            self.table = self.table[:0]
        rows = [np.fromiter(map(self.__getitem__, words_of(text)), np.int32) for text in texts]
        if len(self) > len(self.table):
            new = [word for word, _ in zip(reversed(self), range(len(self) - len(self.table)))][::-1]
            self.table = np.concatenate([self.table, self.trees.word_bits(new)])
        return np.array([self.table[r].sum(axis=0, dtype=np.float64) for r in rows])


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().split()


def train(docs: DataFrame, label: str = "lang", order: int = 4, docs_per_language: int = 2000,
          id_column: str = "doc_id", text_column: str = "text") -> ContextTrees:
    """Context trees from about ``docs_per_language`` whole documents of each language of the column ``label``.

    Rows with a null label or text are left out. Tasks count; what reaches the driver is bounded by the sample.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")
    labelled = docs.where(F.col(label).isNotNull() & F.col(text_column).isNotNull())
    sample = sample_per_label(labelled.select(F.col(id_column).alias("id"), F.col(label).alias("label"),
                                              F.col(text_column).alias("text")), "label", docs_per_language, "id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
        for batch in batches:
            for language, text in zip(batch["label"], batch["text"]):
                own = words[language]
                for word in words_of(text):
                    own[word] += 1
        for language, own in words.items():
            sizes = np.fromiter(map(len, own), np.int64, len(own)) + 2
            times = np.repeat(np.fromiter(own.values(), np.int64, len(own)), sizes)
            for length, (keys, positions) in enumerate(_grams(list(own), order) if own else ()):
                known, row = np.unique(keys, return_inverse=True)
                yield pd.DataFrame({"label": language, "length": length, "gram": known.astype(np.int64),
                                    "n": np.bincount(row, times[positions]).astype(np.int64)})

    grams = sample.select("label", "text").mapInPandas(count, "label string, length int, gram long, n long")
    found = grams.groupBy("label", "length", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["label"].unique())
    found["language"] = found["label"].map({name: i for i, name in enumerate(languages)})
    levels = [found[found["length"] == length] for length in range(order + 1)]
    return ContextTrees.freeze(languages, [(level["gram"].to_numpy().astype(np.uint64),
                                            level["language"].to_numpy(np.int64), level["n"].to_numpy())
                                           for level in levels])


def predict(text: Column, trees: ContextTrees) -> Column:
    """A struct of ``lang_pred`` and ``score``, the winner's probability when all languages are equally likely.

    A text that is null or has no letter is ``und`` with score 0, as is every text when no language was learned.
    Equal code lengths go to the first language by name.
    """
    @F.pandas_udf("lang_pred string, score double")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        costs = WordCosts(trees)
        for texts in batches:
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if t is not None and trees.languages and HAS_LETTER.search(t)]
            for first in range(0, len(known), TEXTS_AT_ONCE):
                some = known[first:first + TEXTS_AT_ONCE]
                bits = costs.bits(texts.iloc[i] for i in some)
                scores[some] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                for i, best in zip(some, bits.argmin(axis=1)):
                    names[i] = trees.languages[best]
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    # evaluated once, even where a later filter reads the struct
    return of_texts.asNondeterministic()(text)
