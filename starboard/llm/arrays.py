"""Small Arrow and NumPy idioms for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20


def iter_text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Cut a column into runs of whole texts of about ``max_bytes``: the rows of each run, and its texts."""
    raw = column.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(raw).to_numpy()
    for rows in find_equal_runs(sizes_to_offsets(sizes)[:-1] // max_bytes):
        yield rows, [text.decode(errors="replace") for text in raw[rows].to_pylist()]


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """The stretches of equal neighbours."""
    cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return [slice(start, end) for start, end in pairwise(cuts) if start < end]


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[pa.Table]:
    """The groups of a partition that is sorted by an integer key, one at a time."""
    pieces = (
        batch[rows]
        for batch in batches
        for rows in find_equal_runs(batch[key].to_numpy())
    )
    for _, group in groupby(pieces, lambda piece: piece[key][0].as_py()):
        yield pa.Table.from_batches(list(group))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive pieces starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def find_sorted_indices(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's index in a sorted array, or -1 if it is absent."""
    if not len(ordered):
        return np.full(values.shape, -1)
    places = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[places] == values, places, -1)


def mix_bits64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits mixed, by the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Adam:
    """Gradient descent with the step sizes of Kingma and Ba (ICLR 2015). It changes ``weights`` in place."""

    def __init__(self, weights: np.ndarray, rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        rate = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights -= rate * self._mean / (np.sqrt(self._square) + 1e-6)
