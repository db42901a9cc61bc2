"""Repetition inside documents, by suffix arrays over words.

The suffixes of a document's words are sorted by prefix doubling. Neighbours in that order share the longest prefixes
there are, so the longer of a suffix's two common prefixes is the longest passage that starts there and occurs
again. These passages, each extended as far as it repeats, are united into covered spans. A document is repetitive
when long passages cover too large a part of it, or when a single one is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
BYTES_AT_ONCE = 1 << 21
COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run of symbols from there that also starts elsewhere.

    ``symbols`` are numbers from 0 on; the last one must occur only once.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.concatenate([[True], np.diff(symbols[order]) != 0])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels = [rank.copy()]
    # suffixes that still share their rank with another, in order of rank
    tied = order[~(first & np.append(first[1:], True))]
    while len(tied):
        key = rank[tied] * n + rank[tied + (1 << len(levels) - 1)]
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        new_group = np.concatenate([[True], np.diff(key // n) != 0])
        new_key = np.concatenate([[True], np.diff(key) != 0])
        at = np.arange(len(tied))
        inside = np.maximum.accumulate(np.where(new_key, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
        rank[tied] += inside
        levels.append(rank.copy())
        tied = tied[~(new_key & np.append(new_key[1:], True))]
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    near = np.flatnonzero(levels[0][suffixes[:-1]] == levels[0][suffixes[1:]])
    one, other, shared = suffixes[near], suffixes[near + 1], np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][one + shared] == levels[level][other + shared]
        shared[same] += 1 << level
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, one, shared)
    np.maximum.at(longest, other, shared)
    return longest


def _covered(lengths: np.ndarray) -> np.ndarray:
    """Positions inside some span that starts at a position and has its length there."""
    at = np.arange(len(lengths))
    return np.maximum.accumulate(at + lengths) > at


def measure(texts: list[str | None], passage_words: int) -> np.ndarray:
    """One row of ``COLUMNS`` per text, from one suffix array over all of them.

    Words of different texts count as different, so that no passage is found across texts.
    """
    numbers: dict = {}
    symbols, rows, words_in = [], np.zeros((len(texts), len(COLUMNS)), np.int64), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        numbers.clear()
        own = [numbers.setdefault(word, len(numbers)) for word in words]
        offset = symbols[-1][-1] + 1 if symbols else 0
        symbols.append(np.array([*own, len(numbers)], np.int64) + offset)  # ends in a symbol of its own
        words_in.append(len(words))
        rows[i, :4] = (len(words), sum(len(w.decode()) for w in words) if not data.isascii() else sum(map(len, words)),
                       len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)))
    longest = longest_repeats(np.concatenate(symbols))
    starts = np.cumsum([0, *(n + 1 for n in words_in[:-1])])
    passages = np.where(longest >= passage_words, longest, 0)
    windows = np.where(longest >= WINDOW_WORDS, WINDOW_WORDS, 0)
    rows[:, 4] = np.add.reduceat(_covered(windows), starts, dtype=np.int64)
    rows[:, 5] = np.add.reduceat(_covered(passages), starts, dtype=np.int64)
    rows[:, 6] = np.maximum.reduceat(longest, starts)
    return rows


def _slices(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in runs of about ``BYTES_AT_ONCE`` characters, at least one text each."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text or "") + 1
        if size >= BYTES_AT_ONCE:
            yield run
            run, size = [], 0
    if run:
        yield run


def repetition(text: Column, passage_words: int = 10) -> Column:
    """A struct of ``COLUMNS`` for each text; a null text counts as empty.

    ``n_repeat_words``: words in five-word windows that occur at least twice. ``n_covered_words``: words in repeated
    passages of at least ``passage_words`` words. ``longest_repeat``: words of the longest repeated passage.
    """
    @F.pandas_udf(", ".join(f"{name} long" for name in COLUMNS))
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [measure(some, passage_words) for some in _slices(texts)]
            yield pd.DataFrame(np.concatenate(rows or [np.zeros((0, len(COLUMNS)), np.int64)]), columns=COLUMNS)

    return of_texts.asNondeterministic()(text)


def judge(docs: DataFrame, passage_words: int = 10, most_covered: float = 0.2, longest: int = 50, least_words: int = 10,
          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``COLUMNS`` and the verdicts ``base_failed`` and ``kept`` of every document; the measures of passages come last.

    ``base_failed``: fewer than ``least_words`` words, or over a fifth of them in repeated five-word windows. ``kept``
    also needs at most ``most_covered`` of the words in repeated passages and none over ``longest`` words. Repeated
    rows are judged one by one, null ids are kept, other columns of ``docs`` are ignored.
    """
    measured = docs.select(F.col(id_column), repetition(F.col(text_column), passage_words).alias("found"))
    measured = measured.select(id_column, "found.*")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    kept = (F.col("n_covered_words") <= most_covered * F.col("n_words")) & (F.col("longest_repeat") <= longest)
    judged = measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & kept)
    return judged.select(id_column, *COLUMNS[:5], "base_failed", "kept", *COLUMNS[5:])
