"""A K2-treap: a compressed quadtree over a grid of terms and documents.

Each cell holds the largest impact below it. Cells without any are not stored.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

#: Document ranges that are opened together.
_TOGETHER = 256


def _spaced(values: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers, each followed by a zero."""
    out = values.astype(np.uint64)
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)
    ):
        out = (out | out << np.uint64(shift)) & np.uint64(mask)
    return out


@dataclass(frozen=True)
class ImpactGrid:
    """Cells in order of their level, then of their place on a Z-shaped curve.

    ``quadrants`` has four bits for each cell that isn't a single entry, telling which
    quarters hold something; ``best`` has the largest impact of every cell.
    """

    height: int
    quadrants: np.ndarray
    best: np.ndarray

    @staticmethod
    def build(terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray) -> ImpactGrid:
        """The grid of distinct ``(term, document)`` entries, of which there is at least one."""
        height = max(int(terms.max()), int(documents.max()), 1).bit_length()
        places = _spaced(terms) << np.uint64(1) | _spaced(documents)
        order = np.argsort(places)
        places, best = places[order], [impacts[order].astype(np.int32)]
        quadrants = []
        for _ in range(height):
            parents = places >> np.uint64(2)
            starts = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
            bits = np.left_shift(1, (places & np.uint64(3)).astype(np.uint8), dtype=np.uint8)
            quadrants.append(np.bitwise_or.reduceat(bits, starts))
            best.append(np.maximum.reduceat(best[-1], starts))
            places = parents[starts]
        return ImpactGrid(height, np.concatenate(quadrants[::-1]), np.concatenate(best[::-1]))

    def opened(self) -> OpenGrid:
        """The grid with pointers to quarters, for searches."""
        there = ((self.quadrants[:, None] >> np.arange(4, dtype=np.uint8)) & 1).ravel()
        quarters = np.zeros(4 + len(there), np.int32)  # cell 0 stands for nothing, cell 1 is the root
        np.cumsum(there, dtype=np.int32, out=quarters[4:])
        quarters[4:] += 1
        quarters[4:] *= there
        return OpenGrid(self.height, quarters, np.concatenate([np.zeros(1, np.int32), self.best]))


@dataclass(frozen=True)
class OpenGrid:
    """An impact grid whose cells know the numbers of their quarters."""

    height: int
    quarters: np.ndarray
    best: np.ndarray

    def top(self, terms: np.ndarray, weights: np.ndarray, count: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that can be among the best ``count``, all that score at least ``least``.

        A score is the weighted sum of the impacts of ``terms``. The paths of all terms
        descend together: a range of documents is as good as the sum of their cells
        at most, and the best ranges are halved first. What can't reach the last of the
        best so far is never opened. Documents that tie with it are returned as well.
        """
        documents, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        heap = [(-np.inf, 0, np.zeros(1, np.int64), np.zeros(1, np.int64), np.ones((1, len(terms)), np.int32))]
        pushed = 0
        while heap and -heap[0][0] >= least:
            _, _, level, start, cells = heapq.heappop(heap)
            side = 4 * cells + 2 * ((terms >> (self.height - 1 - level)[:, None]) & 1)
            cells = np.concatenate([self.quarters[side], self.quarters[side + 1]])
            bound = self.best[cells] @ weights  # in 64 bits
            level, start = np.tile(level + 1, 2), np.concatenate([2 * start, 2 * start + 1])
            single = (level == self.height) & (bound >= least)
            if single.any():
                documents, scores = np.concatenate([documents, start[single]]), np.concatenate([scores, bound[single]])
                if len(scores) > count:
                    least = max(least, int(np.partition(scores, -count)[-count]))
                    documents, scores = documents[scores >= least], scores[scores >= least]
            rest = np.flatnonzero((level < self.height) & (bound >= least))
            rest = rest[np.argsort(-bound[rest])]
            for at in range(0, len(rest), _TOGETHER):
                part, pushed = rest[at : at + _TOGETHER], pushed + 1
                heapq.heappush(heap, (-int(bound[part[0]]), pushed, level[part], start[part], cells[part]))
        return documents, scores
