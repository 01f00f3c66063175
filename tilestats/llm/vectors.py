"""Convert Arrow list arrays to NumPy matrices and compute cosine similarity in double precision."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tilestats.llm.arrays import distinct, counts_to_offsets, concat_ranges


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a matrix per vector dimension, with rows rescaled exactly so squaring cannot overflow."""
    values = vectors.flatten().to_numpy()
    dims = vectors.value_lengths().to_numpy()
    starts = counts_to_offsets(dims)[:-1]
    for dim in distinct(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            values[concat_ranges(starts[rows], dims[rows])]
            .reshape(len(rows), dim)
            .astype(np.float64)
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def cosine_similarity_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarity between the rows of ``left`` and ``right``."""
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
