"""Per-shard ball tree for batched maximum inner product search."""

import io
from typing import NamedTuple

import numpy as np

_INT64_MIN = np.iinfo(np.int64).min
# Pad each radius by this fraction of (radius + centre norm) so rounding errors never prune a true result.
_TOLERANCE = 1e-9


class BallTree(NamedTuple):
    """Array-backed ball tree. Node `i` bounds `vectors[spans[i, 0]:spans[i, 1]]`; a leaf's `children[i]` are -1."""

    ids: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    spans: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "BallTree":
        """Build the tree by recursive median splits along the axis between two distant points."""
        order, nodes = np.argsort(ids), []

        def build_node(start: int, end: int) -> int:
            rows = order[start:end]
            points = vectors[rows].astype(float)
            centre = points.mean(axis=0)
            distances = np.linalg.norm(points - centre, axis=1)
            radius = distances.max() + _TOLERANCE * (
                distances.max() + np.linalg.norm(centre)
            )
            if len(rows) <= leaf_size:
                rows[:], children = rows[np.argsort(ids[rows])], (-1, -1)
            else:
                pivot = points[distances.argmax()]
                axis = points[np.linalg.norm(points - pivot, axis=1).argmax()] - pivot
                rows[:], middle = (
                    rows[np.argsort(points @ axis, kind="stable")],
                    (start + end) // 2,
                )
                children = build_node(start, middle), build_node(middle, end)
            nodes.append((centre, radius, (start, end), children))
            return len(nodes) - 1

        build_node(0, len(ids))
        min_dtype = np.min_scalar_type(-int(np.abs(vectors).max(initial=0)) - 1)
        return cls(
            ids[order], vectors[order].astype(min_dtype), *map(np.array, zip(*nodes))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        """Deserialize a tree written by `to_bytes`."""
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        exclude_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query indices, ids, scores) for each query's top `k` vectors that meet its minimum score.

        A node's scores are bounded above by `query . centre + |query| * radius`. Each query first descends
        greedily to one leaf to initialize its k-th best score. All queries then traverse the tree together,
        visiting the child with the higher bounds first. Each prunes nodes bounded below its k-th best score.
        """
        dim = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :dim], ((0, 0), (0, max(dim - queries.shape[1], 0)))
        )
        q_float = queries.astype(float)
        norms = np.linalg.norm(q_float, axis=1)
        # Floating point is faster, and exact as long as every partial sum fits in the 53-bit significand.
        q_exact = (
            q_float
            if norms.max() * (np.linalg.norm(self.centres[-1]) + self.radii[-1]) < 2**52
            else queries
        )
        top_k = np.repeat(min_scores[:, None], k, axis=1)
        hits = [np.empty((3, 0), np.int64)]
        first_leaf = np.full(len(queries), -1)

        def visit(node: int, query_idx: np.ndarray, greedy: bool) -> None:
            children = self.children[node]
            if children[0] < 0:
                hits.append(
                    self._scan(
                        node,
                        query_idx[first_leaf[query_idx] != node],
                        q_exact,
                        top_k,
                        exclude_ids,
                    )
                )
                if greedy:
                    first_leaf[query_idx] = node
                return
            bounds = (
                self.centres[children] @ q_float[query_idx].T
                + self.radii[children, None] * norms[query_idx]
            )
            for side in np.argsort(-bounds.sum(axis=1)):
                should_visit = bounds[side] >= top_k[query_idx, 0]
                if greedy:
                    should_visit &= bounds.argmax(axis=0) == side
                if should_visit.any():
                    visit(children[side], query_idx[should_visit], greedy)

        for greedy in (True, False):
            visit(len(self.radii) - 1, np.arange(len(queries)), greedy)
        results = np.concatenate(hits, axis=1)
        query_idx, ids, scores = results = results[
            :, results[2] >= top_k[results[0], 0]
        ]
        results = results[:, np.lexsort((ids, -scores, query_idx))]
        return tuple(
            results[
                :,
                np.arange(results.shape[1]) - np.searchsorted(results[0], results[0])
                < k,
            ].copy()
        )

    def _scan(
        self,
        leaf: int,
        query_idx: np.ndarray,
        queries: np.ndarray,
        top_k: np.ndarray,
        exclude_ids: np.ndarray | None,
    ) -> np.ndarray:
        """Score a leaf, update `top_k` in place, and return hits that meet the k-th best score (`top_k[:, 0]`)."""
        rows, k = slice(*self.spans[leaf]), top_k.shape[1]
        scores = (
            queries[query_idx] @ self.vectors[rows].T.astype(queries.dtype)
        ).astype(np.int64)
        if exclude_ids is not None:
            scores[exclude_ids[query_idx, None] == self.ids[rows]] = _INT64_MIN
        has_hits = scores.max(axis=1) >= top_k[query_idx, 0]
        query_idx = query_idx[has_hits]
        scores = scores[has_hits]
        top_k[query_idx] = np.partition(
            np.concatenate((top_k[query_idx], scores), axis=1), -k, axis=1
        )[:, -k:]
        # Leaves are sorted by id, so only the first k ties can appear in the result.
        tied = (scores == top_k[query_idx, :1]) & (scores != _INT64_MIN)
        row, column = np.nonzero(
            (scores > top_k[query_idx, :1]) | (tied & (tied.cumsum(axis=1) <= k))
        )
        return np.stack((query_idx[row], self.ids[rows][column], scores[row, column]))
