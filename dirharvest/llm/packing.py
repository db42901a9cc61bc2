"""Packing of token sequences by minimum bin slack.

A document's full windows stand alone. Its rest, shorter than a window, goes to a pool. For each window the longest
rest left in the pool is taken, and a subset-sum table kept as a bit set finds the rests whose lengths fill the
window best; walking the table back gives how many of each length to use. If no choice fills the window, another
rest is cut to fill the gap. A pool's last tokens form sequences whose lengths are powers of two, which need no
padding.

Pools are filled within a task from the rows it reads, so packing shuffles nothing and holds at most one pool of
rests in memory.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirharvest.llm.bpe import encode_all
from dirharvest.llm.tokens import shared

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
PIECE_FIELDS = [field.split()[0] for field in PIECES.split(", ")]
ROWS_PER_BATCH = 20_000


def best_fill(lengths: list[int], counts: dict[int, int], space: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``space`` without exceeding it.

    ``lengths`` are the lengths available, ascending; ``counts`` says how many there are of each.
    """
    sums, steps, fits = 1, [], (1 << (space + 1)) - 1
    for length in reversed(lengths):
        for _ in range(min(counts[length], space // length)):
            more = (sums | sums << length) & fits
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> space:
            break
    used: dict[int, int] = defaultdict(int)
    left = sums.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> left & 1:
            used[length] += 1
            left -= length
    return dict(used)


class Pool:
    """Rests of documents waiting for a window: (document, first token, ids) by length."""

    def __init__(self, window: int):
        self.window = window
        self.rests: dict[int, list] = defaultdict(list)
        self.lengths: list[int] = []
        self.counts: Counter[int] = Counter()
        self.size = 0

    def add(self, document, start: int, ids: np.ndarray) -> None:
        if not self.rests[len(ids)]:
            insort(self.lengths, len(ids))
        self.rests[len(ids)].append((document, start, ids))
        self.counts[len(ids)] += 1
        self.size += 1

    def take(self, length: int):
        rest = self.rests[length].pop()
        self.counts[length] -= 1
        if not self.rests[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        self.size -= 1
        return rest

    def cut(self, length: int):
        """The first ``length`` tokens of the longest rest, whose other tokens stay in the pool."""
        document, start, ids = self.take(self.lengths[-1])
        if len(ids) > length:
            self.add(document, start + length, ids[length:])
        return document, start, ids[:length]

    def sequences(self) -> Iterator[list]:
        """Empties the pool into lists of pieces, each list one sequence."""
        while self.size:
            pieces = [self.take(self.lengths[-1])]
            space = self.window - len(pieces[0][2])
            fitting = self.lengths[:bisect_right(self.lengths, space)]
            for length, times in best_fill(fitting, self.counts, space).items():
                pieces += [self.take(length) for _ in range(times)]
                space -= length * times
            if space and self.size:
                pieces.append(self.cut(space))
                space = 0
            if space:
                yield from powers_of_two(pieces)
            else:
                yield pieces


def powers_of_two(pieces: list) -> Iterator[list]:
    """The pieces' tokens in order, cut into sequences whose lengths are powers of two, longest first."""
    total, waiting = sum(len(ids) for _, _, ids in pieces), pieces[::-1]
    while total:
        space, sequence = 1 << (total.bit_length() - 1), []
        total -= space
        while space:
            document, start, ids = waiting.pop()
            if len(ids) > space:
                waiting.append((document, start + space, ids[space:]))
            sequence.append((document, start, ids[:space]))
            space -= len(sequence[-1][2])
        yield sequence


def pack(docs: DataFrame, vocabulary: str, window: int = 1024, end_id: int = 0, pool_size: int = 8192,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document is its text's token ids followed by ``end_id``, so a null or empty text is one token long. A piece is
    ``length`` tokens of it from ``start`` on; it lies at ``offset`` of its sequence. Every token lies in exactly one
    piece. Repeated rows are packed as often as given, null ids are kept, other columns of ``docs`` are ignored.
    ``ids_crc32`` is taken over little-endian unsigned 32-bit ids. At most ``pool_size`` rests wait at once.
    """
    id_type = docs.schema[id_column].dataType

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, rows, totals, pool = TaskContext.get().partitionId() << 36, [], {}, Pool(window)
        documents, kind, known = [], None, shared(vocabulary)

        def place(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for document, start, ids in pieces:
                rows.append((document, start, len(ids), zlib.crc32(ids.tobytes()), totals[document], sequence, offset))
                offset += len(ids)
            sequence += 1

        def written() -> pa.RecordBatch:
            at, *columns = zip(*rows) if rows else [()] * (1 + len(PIECE_FIELDS))
            ids = pa.array([documents[i] for i in at], kind)
            rows.clear()
            return pa.RecordBatch.from_arrays([ids, *[pa.array(c, pa.int64()) for c in columns]],
                                              [id_column, *PIECE_FIELDS])

        for batch in batches:
            kind = batch.column(0).type
            for key, text_ids in zip(batch.column(0).to_pylist(), encode_all((text.as_py() for text in batch.column(1)), known)):
                ids = np.append(text_ids, np.uint32(end_id)).astype("<u4")
                document = len(documents)
                documents.append(key)
                totals[document] = len(ids)
                full = len(ids) - len(ids) % window
                for start in range(0, full, window):
                    place([(document, start, ids[start:start + window])])
                if full < len(ids):
                    pool.add(document, full, ids[full:].copy())
                if pool.size >= pool_size:
                    for pieces in pool.sequences():
                        place(pieces)
                    yield written()
                    documents.clear()
                    totals.clear()
                elif len(rows) >= ROWS_PER_BATCH:
                    yield written()
        for pieces in pool.sequences():
            place(pieces)
        if rows:
            yield written()

    schema = f"`{id_column}` {id_type.simpleString()}, {PIECES}"
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(pack_partition, schema)
