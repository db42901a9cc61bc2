"""Token counts that follow edits without encoding whole documents again.

A document keeps a segment tree over runs of pre-tokens: each leaf holds the length and token count of one run, each inner
node the sums of the two below it. Runs end where a word meets white space, a place where no pre-token crosses
whatever else the text holds. An edit finds its leaves by walking the tree, takes in neighbours while a changed
border could let a pre-token cross, encodes that region only and renews the sums above it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirharvest.llm.bpe import encode, encode_all, slices
from dirharvest.llm.tokens import shared

RUN_CHARS = 400
# White space as the vocabulary's split pattern sees it.
RUN_END = regex.compile(r"(?<=\S)(?=\s)")
TREE = "runs array<string>, chars array<long>, tokens array<long>"
EDITS = "array<struct<start:int,length:int,text:string>>"

# Contact data and credentials: e-mail addresses, IPv4 addresses, long hexadecimal keys.
REDACTED = (
    (regex.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+"), "[email]"),
    (regex.compile(r"\b\d{1,3}(?:\.\d{1,3}){3}\b"), "[address]"),
    (regex.compile(r"\b[0-9a-fA-F]{32,}\b"), "[key]"),
)


def runs_of(text: str) -> list[str]:
    """The text in runs of about ``RUN_CHARS`` characters that no pre-token crosses."""
    cuts, at = [0], RUN_CHARS
    while at < len(text) and (end := RUN_END.search(text, at)):
        cuts.append(end.start())
        at = end.start() + RUN_CHARS
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


@dataclass
class TokenTree:
    """A text in runs, with the sums of characters (row 0) and tokens (row 1) as a binary heap: node 1 is the whole."""

    runs: list[str]
    sums: np.ndarray
    vocabulary: str
    encoded_chars: int = 0

    @classmethod
    def build_all(cls, texts: Iterable[str | None], vocabulary: str) -> Iterator["TokenTree"]:
        """The tree of each text. The runs of many texts are encoded together, as their new words are then looked up once."""
        for some in slices(texts):
            runs = [runs_of(text) for text in some]
            counts = map(len, encode_all(chain.from_iterable(runs), vocabulary))
            for own in runs:
                yield cls.of_runs(own, list(islice(counts, len(own))), vocabulary)

    @classmethod
    def build(cls, text: str, vocabulary: str) -> "TokenTree":
        return next(cls.build_all([text], vocabulary))

    @classmethod
    def of_runs(cls, runs: list[str], tokens: list[int], vocabulary: str) -> "TokenTree":
        level = width = 1 << (len(runs) - 1).bit_length()
        tree = cls(runs, np.zeros((2, 2 * width), np.int64), vocabulary)
        tree.sums[:, width:width + len(runs)] = [len(run) for run in runs], tokens
        while level > 1:
            tree.sums[:, level // 2:level] = tree.sums[:, level:2 * level:2] + tree.sums[:, level + 1:2 * level:2]
            level //= 2
        return tree

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, or the last one with text, and the place inside it."""
        width, node = self.sums.shape[1] // 2, 1
        place = min(place, max(0, int(self.sums[0, 1]) - 1))
        while node < width:
            node *= 2
            if place >= self.sums[0, node]:
                place -= int(self.sums[0, node])
                node += 1
        return min(node - width, len(self.runs) - 1), place

    def edit(self, start: int, length: int, text: str) -> None:
        """Replaces ``length`` characters from ``start`` on, both cut to the text's end, by ``text``."""
        start = min(start, int(self.sums[0, 1]))
        length = min(length, int(self.sums[0, 1]) - start)
        first, _ = self.find(start)
        last, _ = self.find(start + max(length, 1) - 1)
        offset = start - self._before(first)
        old = "".join(self.runs[first:last + 1])
        region = old[:offset] + text + old[offset + length:]
        while first and not self._parts(next((r for r in reversed(self.runs[:first]) if r), ""), region):
            first -= 1
            region = self.runs[first] + region
        while last + 1 < len(self.runs) and not self._parts(region, next((r for r in self.runs[last + 1:] if r), "")):
            last += 1
            region += self.runs[last]
        self.encoded_chars += len(region)
        for leaf in range(first, last + 1):
            self._set(leaf, region if leaf == first else "")

    def edit_all(self, edits) -> None:
        """Applies edits without overlaps, given in places of the text before any of them."""
        # from the last to the first, so that earlier places stay valid
        for edit in sorted(edits, key=lambda e: e["start"], reverse=True):
            self.edit(edit["start"], edit["length"], edit["text"] or "")

    def _before(self, leaf: int) -> int:
        """Characters in the leaves before ``leaf``."""
        node, total = leaf + self.sums.shape[1] // 2, 0
        while node > 1:
            total += int(self.sums[0, node - 1]) if node % 2 else 0
            node //= 2
        return total

    @staticmethod
    def _parts(left: str, right: str) -> bool:
        """Whether no pre-token can cross from ``left`` to ``right``."""
        return bool(left and right and RUN_END.search(left[-1] + right[0]))

    def _set(self, leaf: int, run: str) -> None:
        self.runs[leaf] = run
        node = leaf + self.sums.shape[1] // 2
        change = np.array([len(run), len(encode(run, self.vocabulary))]) - self.sums[:, node]
        while node:
            self.sums[:, node] += change
            node //= 2


def redactions(text: Column) -> Column:
    """Edits that replace contact data and credentials in each text by a placeholder."""
    @F.pandas_udf(EDITS)
    def of_texts(texts: pd.Series) -> pd.Series:
        return texts.map(find_redactions)

    return of_texts(text)


def find_redactions(text: str | None) -> list[dict]:
    """Edits of one text, first to last, without overlaps: what an earlier pattern took, a later one leaves."""
    found: list[tuple[int, int, str]] = []
    for pattern, placeholder in REDACTED:
        free, at = [], 0
        for match in pattern.finditer(text or ""):
            # both lists ascend, so what was found before is walked through once for each pattern
            while at < len(found) and found[at][1] <= match.start():
                at += 1
            if at == len(found) or found[at][0] >= match.end():
                free.append((match.start(), match.end(), placeholder))
        found = sorted(found + free)
    return [{"start": start, "length": end - start, "text": placeholder} for start, end, placeholder in found]


def token_tree(text: Column, vocabulary: str) -> Column:
    """The tree of each text: a struct of ``runs``, ``chars`` and ``tokens``. A null text counts as empty."""
    @F.pandas_udf(TREE)
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared(vocabulary)
        for texts in batches:
            trees = list(TokenTree.build_all(texts, known))
            yield pd.DataFrame({"runs": [t.runs for t in trees], "chars": [t.sums[0] for t in trees],
                                "tokens": [t.sums[1] for t in trees]})

    return of_texts.asNondeterministic()(text)


def edited_tree(tree: Column, edits: Column, vocabulary: str) -> Column:
    """Each tree after its edits, with ``encoded_chars``, the characters that had to be encoded again.

    Edits are (start, length, text) in characters of the text before any of them, and do not overlap. Null edits
    change nothing; a null replacement deletes.
    """
    @F.pandas_udf(f"{TREE}, encoded_chars long")
    def of_trees(batches: Iterator[tuple[pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = shared(vocabulary)
        for trees, changes in batches:
            rows = []
            for runs, chars, tokens, wanted in zip(trees["runs"], trees["chars"], trees["tokens"], changes):
                edited = TokenTree(list(runs), np.stack([chars, tokens]).astype(np.int64), known)
                edited.edit_all(wanted if wanted is not None else [])
                rows.append((edited.runs, edited.sums[0], edited.sums[1], edited.encoded_chars))
            yield pd.DataFrame(rows, columns=["runs", "chars", "tokens", "encoded_chars"])

    return of_trees.asNondeterministic()(tree, edits)


def count_after_redaction(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token counts before and after contact data and credentials are replaced by placeholders.

    Returns id, ``n_tokens``, ``n_edits``, ``n_tokens_after`` and ``encoded_chars``. Repeated rows are counted one by one, null
    ids are kept, null texts count as empty, and other columns are ignored.
    """
    @F.pandas_udf("n_tokens long, n_edits int, n_tokens_after long, encoded_chars long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared(vocabulary)
        for texts in batches:
            yield pd.DataFrame([_redacted_counts(text, tree) for text, tree in zip(texts, TokenTree.build_all(texts, known))],
                               columns=["n_tokens", "n_edits", "n_tokens_after", "encoded_chars"])

    return docs.select(F.col(id_column), of_texts.asNondeterministic()(F.col(text_column)).alias("found")).select(
        id_column, "found.*")


def _redacted_counts(text: str | None, tree: TokenTree) -> tuple[int, int, int, int]:
    before, wanted = tree.tokens, find_redactions(text)
    tree.edit_all(wanted)
    return before, len(wanted), tree.tokens, tree.encoded_chars
