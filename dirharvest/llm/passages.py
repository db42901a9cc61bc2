"""Removal of passages that occur more than once in a corpus, by seeds that are extended both ways.

A passage is repeated when it has at least ``least`` words and its exact sequence of words also starts elsewhere, in
another document or in the same one. A little over half as many words make a seed. Of the seeds in each window of
``least`` words, the one with the smallest hash is its anchor. Equal windows have equal anchors, so documents that share a
passage meet on an anchor in it, though only about one word in ten starts one.

Occurrences of an anchor are extended by as many words on both sides as a window may reach. Where the whole stretch recurs,
all of it is repeated. Each distinct stretch, however many copies it has, then stands for all of them: where an anchor has
several, they are compared window by window to find how far they agree. Overlapping finds unite into maximal passages.
No step pairs up the occurrences of an anchor, and a very common one is counted before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirharvest.llm.staging import staged

BYTES_AT_ONCE = 1 << 21
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
SPACE = b" \t\n\x0b\x0c\r"


def pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, divided at white space (U+0020, U+0009 to U+000D), in lists of bounded size."""
    data, start = (text or "").encode(), 0
    while start < len(data):
        end = min(start + BYTES_AT_ONCE, len(data))
        while end < len(data) and data[end] not in SPACE:
            end += 1
        yield data[start:end].split()
        start = end


def word_hashes(text: str | None) -> np.ndarray:
    found = [pd.util.hash_array(np.array(words, object), categorize=False) for words in pieces(text) if words]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


class Windows:
    """Hashes of word sequences of several texts, joined; ``firsts`` has the place of each text's first word."""

    def __init__(self, texts: list[np.ndarray], least: int):
        self.seed = least // 2 + 1
        self.reach = least - self.seed
        words = np.concatenate(texts)
        sizes = np.array([len(t) for t in texts])
        self.ends = np.cumsum(sizes)
        self.firsts = self.ends - sizes
        powers = np.cumprod(np.append(np.uint64(1), np.full(len(words), FACTOR, np.uint64)))
        self.back = np.cumprod(np.append(np.uint64(1), np.full(len(words), INVERSE, np.uint64)))
        self.sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1]))
        text_of = np.repeat(np.arange(len(texts)), sizes)
        starts = np.flatnonzero(np.arange(len(words)) + least <= self.ends[text_of])
        self.text_of, self.starts, self.anchors = text_of, starts, starts
        if len(starts):
            seeds = self.hashes(np.arange(len(words) - self.seed + 1), self.seed)
            self.anchors = starts + sliding_window_view(seeds, self.reach + 1)[starts].argmin(1)

    def hashes(self, starts: np.ndarray, lengths) -> np.ndarray:
        """Hashes of the sequences of ``lengths`` words from the places ``starts``."""
        return _mixed((self.sums[starts + lengths] - self.sums[starts]) * self.back[starts])


def _blocks(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[pa.RecordBatch, Windows, np.ndarray]]:
    """The texts with at least ``least`` words in groups of bounded size: their batch, their windows and their rows in it."""
    for batch in batches:
        texts, rows, size = [], [], 0
        for row, text in enumerate(batch.column("text")):
            hashes = word_hashes(text.as_py())
            if len(hashes) >= least:
                texts.append(hashes)
                rows.append(row)
                size += len(hashes)
            if size > BYTES_AT_ONCE // 8:
                yield batch, Windows(texts, least), np.array(rows)
                texts, rows, size = [], [], 0
        if texts:
            yield batch, Windows(texts, least), np.array(rows)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def anchors(docs: DataFrame, least: int) -> DataFrame:
    """The anchors of all documents (``key``, ``text``): place ``at``, hashes of the ``anchor`` and of the ``stretch`` that
    holds it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, windows, rows in _blocks(batches, least):
            at = np.unique(windows.anchors)
            text = windows.text_of[at]
            start = np.maximum(at - windows.reach, windows.firsts[text])
            end = np.minimum(at + windows.seed + windows.reach, windows.ends[text])
            # stretches cut short by the ends of a text are others than whole ones, so their place in them counts
            stretch = _mixed(windows.hashes(start, end - start) + (at - start).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows[text])), pa.array((at - windows.firsts[text]).astype(np.int32)),
                 _signed(windows.hashes(at, windows.seed)), _signed(stretch)], names=["key", "at", "anchor", "stretch"])

    return docs.mapInArrow(find, "key long, at int, anchor long, stretch long")


def windows_at(docs: DataFrame, least: int) -> DataFrame:
    """The windows of ``least`` words whose anchors stand at the places ``at`` of each document (``key``, ``text``, ``at``)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, windows, rows in _blocks(batches, least):
            asked = np.zeros(len(windows.text_of), bool)
            for first, row in zip(windows.firsts, rows):
                asked[first + np.array(batch.column("at")[int(row)].as_py())] = True
            chosen = asked[windows.anchors]
            start, anchor = windows.starts[chosen], windows.anchors[chosen]
            text = windows.text_of[start]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows[text])), _signed(windows.hashes(anchor, windows.seed)),
                 _signed(windows.hashes(start, least)), pa.array((start - windows.firsts[text]).astype(np.int32))],
                names=["key", "anchor", "window", "start"])

    return docs.mapInArrow(find, "key long, anchor long, window long, start int")


def repeated_spans(docs: DataFrame, least: int) -> DataFrame:
    """Stretches (``start`` to ``end``, in words) of the documents (``key``, ``text``) that lie in repeated passages.

    Together they cover exactly the words of all repeated passages. They may overlap and reach beyond the ends of a text.
    """
    found = staged(anchors(docs, least), "anchors")
    # counts are written before they are joined: Spark splits a hot anchor only where both sides come straight from a shuffle
    repeated = staged(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    shared = staged(found.join(repeated, "anchor", "left_semi"), "shared-anchors")
    stretches = staged(shared.groupBy("anchor", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("one")), "stretches")
    reach = least - least // 2 - 1
    whole = shared.join(stretches.where("n > 1"), ["anchor", "stretch"], "left_semi").select(
        "key", F.greatest(F.col("at") - reach, F.lit(0)).alias("start"), (F.col("at") + least).alias("end"))

    varied = staged(stretches.where("n = 1").select("anchor").distinct(), "varied-anchors")
    compared = stretches.join(varied, "anchor", "left_semi").select("one.*").groupBy("key").agg(F.collect_list("at").alias("at"))
    windows = staged(windows_at(docs.join(compared, "key"), least), "windows")
    common = staged(windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "window"),
                    "common-windows")
    partly = windows.join(common, ["anchor", "window"], "left_semi").select("key", "start", (F.col("start") + least).alias("end"))
    return whole.unionByName(partly)


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        kept, n, passages = [], 0, []
        for start, end in sorted((s["start"], s["end"]) for s in found) if found is not None else ():
            if passages and start <= passages[-1][1]:
                passages[-1][1] = max(end, passages[-1][1])
            else:
                passages.append([start, end])
        for words in pieces(text):
            stays = np.ones(len(words), bool)
            for start, end in passages:
                stays[max(start - n, 0):max(end - n, 0)] = False
            kept += [b" ".join(compress(words, stays))] if stays.any() else []
            n += len(words)
        rows.append((b" ".join(kept).decode(), n, [{"start": a, "end": min(b, n)} for a, b in passages]))
    return pd.DataFrame(rows, columns=["text", "n_words", "removed"])


def remove_repeats(docs: DataFrame, least: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the words of repeated passages: struct ``kept`` with the new ``text``, ``n_words`` of the old one and
    the maximal passages ``removed`` from it (``start`` and ``end`` in words).

    All copies of a passage go, the first one too. What is repeated is judged on the given texts, not on what is left of
    them. Kept words are joined by single spaces. A null text has no words and gives an empty one; a repeated row is a
    document of its own, so both copies lose all words if they have at least ``least``. Documents are told apart by id and
    text together, so ids may be null or repeat. Other columns stay as they are, but for one named ``kept``, which is replaced.
    """
    key = F.xxhash64(id_column, text_column)
    texts = docs.select(key.alias("key"), F.col(text_column).alias("text"))
    spans = repeated_spans(texts, least).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    rows = docs.select(key.alias("key"), F.col(text_column).alias("text"),
                       F.struct(*[c for c in docs.columns if c not in (text_column, "kept")]).alias("row"))
    without = F.pandas_udf(_without, "text string, n_words long, removed array<struct<start:int,end:int>>")
    return rows.join(spans, "key", "left").select("row.*", without("text", "spans").alias("kept"))
