"""NumPy kernels for the similarity joins. This module imports nothing else from the package."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_PRODUCTS_PER_STEP = 1 << 20
_LEAF_SIZE = 64


def make_lsh_hasher(
    normals: np.ndarray, signature_words: int, band_bits: int
) -> Callable[[Batches], Batches]:
    """Return a batch function that packs each vector's hyperplane sign bits into a ``signature``, then ``bands``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _to_matrix(batch["vector"]) @ normals > 0
            signatures = np.packbits(bits[:, : 64 * signature_words], axis=1).view(
                np.int64
            )
            bands = bits[:, 64 * signature_words :].reshape(
                len(batch), -1, band_bits
            ) @ (1 << np.arange(band_bits))
            yield pa.record_batch(
                [batch["id"], list(signatures), list(bands)],
                ["id", "signature", "bands"],
            )

    return hash_batches


def make_edge_finder(
    radius: float, margin: float, first_axis: int
) -> Callable[[Batches], Batches]:
    """Return a per-tile function that finds edges between points whose distances are accurate to within ``margin``.

    Pairs definitely within ``radius`` form connected components, and each id is linked to its component's minimum id.
    Ambiguous pairs that span different components are emitted after those edges, with ``is_sure`` false.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches))
        ids = rows["id"].unique().sort()
        indices = pc.index_in(rows["id"], ids).to_numpy()
        is_resident = np.asarray(rows["is_resident"])
        points = np.empty((len(ids), len(rows["code"][0])))
        points[indices] = _to_matrix(rows["code"])
        half_sq_norms = np.square(points).sum(axis=1) / 2
        root = np.arange(len(ids))
        ambiguous_chunks = [np.empty((2, 0), int)]
        join_sides = indices[~is_resident], indices[is_resident]
        for visitors, residents in split_into_blocks(
            points, *join_sides, radius + margin, first_axis
        ):
            half_sq_dists = (
                half_sq_norms[visitors, None]
                + half_sq_norms[residents]
                - points[visitors] @ points[residents].T
            )
            is_candidate = half_sq_dists <= (radius + margin) ** 2 / 2
            is_match = half_sq_dists <= max(radius - margin, 0) ** 2 / 2 - 1e-6
            src, dst = np.nonzero(is_candidate & ~is_match)
            ambiguous_chunks.append(np.array([visitors[src], residents[dst]]))
            _merge_components(
                root,
                visitors,
                residents,
                is_match & (root[visitors, None] != root[residents]),
            )
        (non_roots,), ambiguous = np.nonzero(root != np.arange(len(root))), np.hstack(
            ambiguous_chunks
        )
        src, dst = np.hstack(
            [
                [non_roots, root[non_roots]],
                ambiguous[:, root[ambiguous[0]] != root[ambiguous[1]]],
            ]
        )
        yield pa.record_batch(
            {
                "a": ids.take(src),
                "b": ids.take(dst),
                "is_sure": np.arange(len(src)) < len(non_roots),
            }
        )

    return find_edges


def split_into_blocks(
    points: np.ndarray,
    visitors: np.ndarray,
    residents: np.ndarray,
    radius: float,
    first_axis: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split residents at the median of successive axes, as in a k-d tree, and yield each leaf with visitors in range."""
    stack = [(visitors, np.zeros(len(visitors)), residents, first_axis)]
    while stack:
        visitors, sq_dists, residents, axis = stack.pop()
        if not len(visitors) or not len(residents):
            continue
        if len(residents) <= _LEAF_SIZE or axis == points.shape[1]:
            step = max(1, _PRODUCTS_PER_STEP // len(residents))
            yield from (
                (visitors[start : start + step], residents)
                for start in range(0, len(visitors), step)
            )
            continue
        median = np.median(points[residents, axis])
        offsets = points[visitors, axis] - median
        is_above = points[residents, axis] > median
        for side in (False, True):
            child_sq_dists = sq_dists + np.square(offsets) * ((offsets > 0) != side)
            in_range = child_sq_dists <= radius**2 / 2
            stack.append(
                (
                    visitors[in_range],
                    child_sq_dists[in_range],
                    residents[is_above == side],
                    axis + 1,
                )
            )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _merge_components(
    root: np.ndarray, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> None:
    """Merge the components linked by ``adjacency``, updating ``root`` (each node's component minimum) in place."""
    while (has_edge := adjacency.any(axis=1)).any():
        rows = rows[has_edge]
        adjacency = adjacency[has_edge]
        src = root[rows]
        dst = root[columns[adjacency.argmax(axis=1)]]
        (matched_cols,) = np.nonzero(adjacency.any(axis=0))
        src = np.concatenate(
            [src, root[rows[adjacency[:, matched_cols].argmax(axis=0)]]]
        )
        dst = np.concatenate([dst, root[columns[matched_cols]]])
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := root[root], root):
            root[:] = compressed
        adjacency &= root[rows, None] != root[columns]
