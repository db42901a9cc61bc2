"""Byte-pair encoding with an index of pair occurrences.

Texts are split into pre-tokens. The distinct pre-tokens that a worker has not met before are encoded together: an index
maps the rank of each mergeable pair to all its positions, ranks are applied in ascending order to every
position at once, and each merge enters the pairs it creates. A merge creates only pairs of higher rank, so the
result is the same as merging each pre-token on its own. The index holds neighbouring ranks together: as pre-tokens do
not touch each other, the lowest rank of each is applied in the same step.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from dirharvest.llm.tokens import SPLIT_PATTERN, byte_letters, token_bytes

PRE_TOKENS_KEPT = 400_000
CHARS_AT_ONCE = 1 << 23
RANKS_AT_ONCE = 256
RARE_PLANES = re.compile("[\U00010000-\U0010ffff]")


def common_words() -> re.Pattern:
    """The split pattern for texts without characters above U+FFFF. It lists the characters of each class, which takes a
    third of the time that looking up their properties takes."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    letters, numbers, spaces = ("".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(f"{kind}+", characters))
                                for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


class PairMerges:
    """Merge rules and vocabulary of a byte-level BPE file, given as text."""

    def __init__(self, vocabulary: str):
        parsed, letters = json.loads(vocabulary), byte_letters()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ids = {t: i for t, i in parsed["model"]["vocab"].items() if t not in self.special}
        self.pieces = {i: token_bytes(t, letters) for t, i in ids.items()}
        self.pieces |= {i: t.encode() for t, i in self.special.items()}
        self.of_byte = np.array([ids[letter] for letter, _ in sorted(letters.items(), key=lambda item: item[1])])
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.left, self.right = (np.array([ids[m[side]] for m in merges]) for side in (0, 1))
        self.merged = np.array([ids[a + b] for a, b in merges])
        keys = self.left << 32 | self.right
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.words, self.common_words = regex.compile(SPLIT_PATTERN), common_words()
        self.special_at = regex.compile(f"({'|'.join(map(regex.escape, self.special))})") if self.special else None

    def pre_tokens(self, text: str) -> list[str]:
        """The text's pre-tokens; a special token's string is one of its own and ends those around it."""
        words = self.words if RARE_PLANES.search(text) else self.common_words
        if not any(token in text for token in self.special):
            return words.findall(text)
        return [piece for part in self.special_at.split(text)
                for piece in ([part] if part in self.special else words.findall(part))]

    def encode(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pre-tokens, joined, and how many each has. Special tokens are not looked for."""
        encoded = [word.encode() for word in pre_tokens]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        starts, end = np.cumsum(sizes) - sizes, int(sizes.sum())
        owner = np.repeat(np.arange(len(encoded)), sizes)
        # one more symbol stands before and after every pre-token; it pairs with nothing
        ids = np.append(self.of_byte[np.frombuffer(b"".join(encoded), np.uint8)], -1)
        after, before = np.minimum(np.arange(1, end + 2), end), np.arange(-1, end)
        after[starts + sizes - 1] = end
        before[starts] = end
        none = len(self.keys) + RANKS_AT_ONCE  # in no group that has pairs
        ranks = np.full(end + 1, none)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(positions: np.ndarray) -> None:
            """Adds the pairs that start at the positions to the index."""
            pair = ids[positions] << 32 | ids[after[positions]]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            ranks[positions] = found = np.where(self.keys[at] == pair, self.rank[at], none)
            positions, groups = positions[found < none], found[found < none] // RANKS_AT_ONCE
            by_group = np.argsort(groups, kind="stable")
            positions, groups = positions[by_group], groups[by_group]
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
            for start, stop in zip(cuts, cuts[1:] if len(groups) else ()):
                add(int(groups[start]), positions[start:stop])

        def add(group: int, positions: np.ndarray) -> None:
            if group not in index:
                index[group] = []
                heappush(waiting, group)
            index[group].append(positions)

        enter(np.arange(end))
        while waiting:
            group = heappop(waiting)
            at = np.sort(np.concatenate(index.pop(group)))
            at = at[np.append(True, at[1:] != at[:-1])]
            at = at[ranks[at] // RANKS_AT_ONCE == group]
            if not len(at):
                continue
            rank, owners = ranks[at], owner[at]
            first = np.append(True, owners[1:] != owners[:-1])
            lowest = rank == np.minimum.reduceat(rank, np.flatnonzero(first))[np.cumsum(first) - 1]
            if not lowest.all():
                add(group, at[~lowest])
            at, rank = at[lowest], rank[lowest]
            twins = self.left[rank] == self.right[rank]
            if twins.any():
                at = np.sort(np.concatenate([at[~twins], _apart(at[twins], after)]))
                rank = ranks[at]
            other = after[at]
            ids[at], ids[other], ranks[other] = self.merged[rank], -1, none
            after[at] = after[other]
            before[after[at]] = at
            enter(np.concatenate([at, before[at]]))
        left_over = ids[:end] >= 0
        return ids[:end][left_over].astype("<u4"), np.add.reduceat(left_over, starts, dtype=np.int64)


def _apart(positions: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The positions of equal pairs to merge from left to right, without those whose first half is already used."""
    chosen, used = [], -1
    for at, other in zip(positions.tolist(), after[positions].tolist()):
        if at != used:
            chosen.append(at)
            used = other
    return np.array(chosen, np.int64)


@lru_cache(maxsize=2)
def merges_of(vocabulary: str) -> PairMerges:
    return PairMerges(vocabulary)


class PreTokenIds(dict):
    """Row numbers of pre-tokens in a growing table of their token ids, shared by a worker's tasks."""

    def __init__(self, merges: PairMerges):
        super().__init__()
        self.merges = merges
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.update({token: row for row, token in enumerate(self.merges.special)})
        self.ids = np.fromiter(self.merges.special.values(), "<u4")
        self.sizes = np.ones(len(self), np.int64)
        self.starts = np.arange(len(self))
        self.new: list[str] = []

    def __missing__(self, pre_token: str) -> int:
        self[pre_token] = row = len(self)
        self.new.append(pre_token)
        return row

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self) > PRE_TOKENS_KEPT:
            self.reset()
        rows = [np.fromiter(map(self.__getitem__, self.merges.pre_tokens(text)), np.int64) for text in texts]
        if self.new:
            ids, sizes = self.merges.encode(self.new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
            self.new = []
        return [self._gather(self.starts[r], self.sizes[r]) for r in rows]

    def _gather(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The table's ids from each start on, as many as the sizes say, joined."""
        ends = np.cumsum(sizes)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


@lru_cache(maxsize=2)
def pre_token_ids(vocabulary: str) -> PreTokenIds:
    return PreTokenIds(merges_of(vocabulary))


def encode_all(texts: Iterable[str | None], vocabulary: str) -> Iterator[np.ndarray]:
    """Token ids of each text (null: none) as unsigned 32-bit integers, however long it is and whatever it holds. Strings of
    special tokens inside a text get the special token's id."""
    known = pre_token_ids(vocabulary)
    return (ids for some in slices(texts) for ids in known.encode(some))


def encode(text: str | None, vocabulary: str) -> np.ndarray:
    return next(encode_all([text], vocabulary))


def decode(ids: np.ndarray, pieces: dict[int, bytes]) -> str:
    """The text of token ids, special tokens included; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(pieces.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


def slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in runs of about ``CHARS_AT_ONCE`` characters, at least one text each."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= CHARS_AT_ONCE:
            yield run
            run, size = [], 0
    if run:
        yield run


def token_ids(text: Column, vocabulary: str) -> Column:
    """Token ids of each text, as an array; none for null and empty texts."""
    @F.pandas_udf("array<int>")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = pre_token_ids(vocabulary)
        for texts in batches:
            yield pd.Series([ids.astype(np.int32) for some in slices(texts) for ids in known.encode(some)], dtype=object)

    return of_texts(text)


def round_trip(text: Column, vocabulary: str) -> Column:
    """A struct that proves a text's encoding and decoding: ``n_tokens``, ``ids_sha256`` over little-endian unsigned
    32-bit ids, ``decoded_sha256`` over the decoded text's UTF-8. A null text counts as empty."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = pre_token_ids(vocabulary)
        for texts in batches:
            rows = [(len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                     hashlib.sha256(decode(ids, known.merges.pieces).encode()).hexdigest())
                    for some in slices(texts) for ids in known.encode(some)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return of_texts.asNondeterministic()(text)
