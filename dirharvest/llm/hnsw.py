"""A hierarchical navigable small-world graph over unit vectors, searched and built for many vectors at a time.

Nodes are numbered by descending level, so level ``l`` holds the first ``sizes[l]`` nodes. Vectors enter a level in
batches of a fraction of what it holds: each finds its neighbours in the level so far and within its batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 32
BUILD_BEAM = 64
TOP_SIZE = 64
EXPANDED_AT_ONCE = 4
MARKS_AT_ONCE = 1 << 25


def _spread(candidates: np.ndarray, similar: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours per row: nearest first, leaving out those nearer to a chosen one than to the row's own
    vector while others remain. ``candidates`` and the result are padded with -1."""
    order = np.argsort(-similar, axis=1, kind="stable")
    candidates, similar = np.take_along_axis(candidates, order, 1), np.take_along_axis(similar, order, 1)
    around = vectors[candidates]
    between = around @ around.transpose(0, 2, 1)
    real = candidates >= 0
    chosen = np.zeros(candidates.shape, bool)
    for c in range(candidates.shape[1]):
        hidden = (chosen & (between[:, c] > similar[:, c, None])).any(axis=1)
        chosen[:, c] = real[:, c] & ~hidden
    first = np.argsort(~chosen * 2 + ~real, axis=1, kind="stable")[:, :DEGREE]
    links = np.take_along_axis(candidates, first, 1)
    return np.pad(links, ((0, 0), (0, DEGREE - links.shape[1])), constant_values=-1)


@dataclass
class Graph:
    vectors: np.ndarray
    sizes: list[int]
    links: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """A graph over float32 unit vectors in random order."""
        sizes = [len(vectors)]
        while sizes[-1] > TOP_SIZE:
            sizes.append(sizes[-1] // (DEGREE // 2))
        graph = cls(vectors, sizes, [np.full((size, DEGREE), -1, np.int32) for size in sizes])
        for level in range(len(sizes) - 1, -1, -1):
            done = 0
            while done < sizes[level]:
                step = min(sizes[level] - done, max(TOP_SIZE, done // 8), 2048)
                graph._insert(level, done, done + step)
                done += step
        return graph

    def _insert(self, level: int, first: int, last: int) -> None:
        new = self.vectors[first:last]
        own = new @ new.T
        np.fill_diagonal(own, -2)
        near = np.argsort(-own, axis=1)[:, :DEGREE]
        candidates, similar = near + first, np.take_along_axis(own, near, 1)
        candidates = np.where(similar > -2, candidates, -1)
        if first:
            known, found = self.search(new, BUILD_BEAM, level, first)
            candidates, similar = np.hstack([candidates, known]), np.hstack([similar, found])
        links = self.links[level]
        links[first:last] = _spread(candidates, similar, self.vectors)
        # the way back: every node linked to gets its nearest new links and is thinned again
        source, place = np.nonzero(links[first:last] >= 0)
        target = links[first:last][source, place]
        closeness = np.einsum("ij,ij->i", new[source], self.vectors[target])
        order = np.lexsort((-closeness, target))
        source, target, closeness = source[order] + first, target[order], closeness[order]
        nodes, start, count = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(start, count)
        few = rank < DEGREE
        row = np.repeat(np.arange(len(nodes)), count)[few]
        incoming = np.full((len(nodes), DEGREE), -1, np.int32)
        incoming[row, rank[few]] = source[few]
        incoming[(incoming[:, :, None] == links[nodes][:, None, :]).any(axis=2)] = -1
        for at in range(0, len(nodes), 1024):
            some = nodes[at:at + 1024]
            both = np.hstack([links[some], incoming[at:at + 1024]])
            closeness = np.einsum("ijk,ik->ij", self.vectors[both], self.vectors[some])
            links[some] = _spread(both, np.where(both >= 0, closeness, -2), self.vectors)

    def search(self, queries: np.ndarray, beam: int, level: int = 0, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for each query and their similarity, padded with -1 and -2.

        ``size``: how many nodes ``level`` holds so far.
        """
        size = self.sizes[level] if size is None else size
        step = max(1, MARKS_AT_ONCE // size)
        parts = [self._search(queries[at:at + step], beam, level, size) for at in range(0, len(queries), step)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, queries: np.ndarray, beam: int, level: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        if level + 1 < len(self.sizes) and size > self.sizes[level + 1]:
            enter, _ = self.search(queries, 2 * EXPANDED_AT_ONCE, level + 1)
        else:
            enter = np.broadcast_to(np.arange(min(size, TOP_SIZE)), (len(queries), min(size, TOP_SIZE)))
        marked = np.zeros((len(queries), size + 1), bool)  # the last column takes the padding
        marked[:, size] = True
        marked[rows, enter] = True
        nodes = np.full((len(queries), beam), -1, np.int64)
        similar = np.full((len(queries), beam), -2, np.float32)
        open_ = np.zeros((len(queries), beam), bool)
        fresh, active = enter, np.arange(len(queries))
        while True:
            value = np.einsum("ijk,ik->ij", self.vectors[fresh], queries[active])
            value[fresh < 0] = -2
            all_nodes = np.hstack([nodes[active], fresh])
            all_similar = np.hstack([similar[active], value])
            all_open = np.hstack([open_[active], fresh >= 0])
            best = np.argpartition(-all_similar, beam - 1, axis=1)[:, :beam]
            nodes[active], similar[active] = np.take_along_axis(all_nodes, best, 1), np.take_along_axis(all_similar, best, 1)
            open_[active] = np.take_along_axis(all_open, best, 1)
            active = active[open_[active].any(axis=1)]
            if not len(active):
                break
            waiting = np.where(open_[active], similar[active], -3)
            some = min(EXPANDED_AT_ONCE, beam)
            chosen = np.argpartition(-waiting, some - 1, axis=1)[:, :some]
            usable = np.take_along_axis(waiting, chosen, 1) > -3
            at = np.take_along_axis(nodes[active], chosen, 1)
            open_[active[:, None], chosen] = False
            fresh = np.where(usable[:, :, None], self.links[level][at], -1).reshape(len(active), -1)
            fresh = np.sort(fresh, axis=1).astype(np.int64)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh[marked[active[:, None], fresh]] = -1
            marked[active[:, None], fresh] = True
        order = np.argsort(-similar, axis=1)
        return np.take_along_axis(nodes, order, 1), np.take_along_axis(similar, order, 1)
