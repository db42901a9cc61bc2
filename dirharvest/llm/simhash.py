"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as its bit counts in 32 two-bit segments. The Manhattan distance of two such
vectors never exceeds the bit distance of their fingerprints, so fingerprints within ``max_bits`` bits also lie
within ``max_bits`` in the embedding. The 32 coordinates are cut into ``max_bits + shared`` blocks: two vectors that
close agree in at least ``shared`` whole blocks, whichever these are. Each choice of so many blocks is a grid; only
fingerprints that share a cell of some grid are compared, first by Manhattan distance, then exactly. More shared blocks
mean more grids with smaller cells. Every number of them finds the same links, so the cheapest for the table is taken.

Documents with equal fingerprints are one node, so groups of copies never meet as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirharvest.llm.components import connected_components
from dirharvest.llm.staging import staged

SEGMENTS = 32
LOW_BITS = 0x5555555555555555
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer words than a shingle is one
    shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, total, SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(first, min(total, first + SHINGLES_AT_ONCE))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text."""
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def _bit_counts(value: Column) -> Column:
    """Two-bit segments, each holding its bit count in unary (00, 01, 11): Manhattan distance is then the
    number of differing bits."""
    shifted = F.shiftrightunsigned(value, 1)
    either = value.bitwiseOR(shifted).bitwiseAND(F.lit(LOW_BITS))
    both = value.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def _grids(max_bits: int, shared: int) -> list[int]:
    """A bit mask per choice of ``shared`` blocks of segments, as signed 64-bit numbers."""
    blocks = np.array_split(np.arange(SEGMENTS), max_bits + shared)
    masks = [sum(3 << (2 * int(s)) for block in chosen for s in block) for chosen in combinations(blocks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def cheapest_blocks(n: int, max_bits: int) -> int:
    """How many shared blocks leave the least work for ``n`` fingerprints: their cells in all grids, and the pairs in a cell.

    Two random segments have the same bit count in 3 of 8 cases.
    """
    def work(shared: int) -> float:
        fixed = SEGMENTS * shared // (max_bits + shared)
        return comb(max_bits + shared, shared) * (n + n * n / 2 * (3 / 8) ** fixed)

    return min(range(1, SEGMENTS - max_bits + 1), key=work)


def fingerprint_links(values: DataFrame, max_bits: int, shared: int | None = None) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``values`` holds distinct fingerprints in the column ``fingerprint``. ``shared`` sets how many blocks a grid fixes (default:
    the cheapest number).
    """
    if not 0 <= max_bits <= SEGMENTS - 2:
        raise ValueError(f"max_bits must lie between 0 and {SEGMENTS - 2}")
    shared = shared or cheapest_blocks(values.count(), max_bits)
    counts = _bit_counts(F.col("fingerprint"))
    cells = F.array(*[F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(mask)).alias("cell"))
                      for i, mask in enumerate(_grids(max_bits, shared))])
    placed = values.select("fingerprint", counts.alias("counts"), F.inline(cells))
    a, b = placed.alias("a"), placed.alias("b")
    near = ((F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
            & (F.col("a.fingerprint") < F.col("b.fingerprint"))
            & (F.bit_count(F.col("a.counts").bitwiseXOR(F.col("b.counts"))) <= max_bits)
            & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits))
    return a.join(b, near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Each document's fingerprint and group: (id, ``fingerprint`` long, ``component_id``).

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest id reachable by links, the document's own included. Empty and null texts share fingerprint 0 and
    are linked like any other. Repeated rows are returned as often as given. Rows with a null id take part,
    but never name a group unless all its ids are null. Other columns of ``docs`` are ignored.
    """
    hashed = staged(docs.select(F.col(id_column).alias("id"),
                                fingerprints(F.col(text_column), shingle_words).alias("fingerprint")), "fingerprints")
    values = staged(hashed.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(values.select("fingerprint"), max_bits))
    grouped = values.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = grouped.join(grouped.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return hashed.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id")


def hex_digits(value: Column) -> Column:
    """A 64-bit number as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
