"""Model protocols and window batching utilities used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import ClassVar, NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from demandcast.settings import SeriesSpec

# Added to a history's standard deviation (in units sold) so constant histories have nonzero scale.
MIN_SPREAD = 0.1


class Forecaster(Protocol):
    spec: SeriesSpec

    def predict(self, history: np.ndarray, origin_idx: np.ndarray) -> np.ndarray:
        """Predict a (level, window, step) array from a history matrix, unclipped and unsorted."""


class StorableModel(Forecaster, Protocol):
    kind: ClassVar[str]

    def to_table(self) -> pa.Table:
        """Serialize the parameters. Their count depends on ``spec``, never on the data."""

    @classmethod
    def from_table(cls, table: pa.Table, spec: SeriesSpec) -> Self:
        """Deserialize the output of ``to_table``. Rows may be in any order."""


class WindowBatch(NamedTuple):
    """A batch of windows within a task, one per matrix row."""

    history: np.ndarray
    targets: np.ndarray
    origin_idx: np.ndarray

    @property
    def size(self) -> int:
        return len(self.origin_idx)

    def take(self, indices: np.ndarray | slice) -> WindowBatch:
        return WindowBatch(*(array[indices] for array in self))


class ListSlices(NamedTuple):
    """Row indices and start positions of contiguous slices in an Arrow list column."""

    row: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray, length: int) -> ListSlices:
        """Enumerate all slices of ``length`` values, in order."""
        counts = np.maximum(np.diff(lists.offsets) - length + 1, 0)
        row_idx = np.repeat(np.arange(len(lists)), counts)
        return cls(
            row_idx, np.arange(len(row_idx)) - (np.cumsum(counts) - counts)[row_idx]
        )

    def chunks(self, size: int) -> Iterator[ListSlices]:
        for start in range(0, len(self.row), size):
            yield ListSlices(
                self.row[start : start + size], self.position[start : start + size]
            )

    def starts(self, lists: pa.ListArray) -> np.ndarray:
        """Return each slice's start offset in the flat values array."""
        return lists.offsets.to_numpy()[self.row] + self.position

    def values(self, lists: pa.ListArray, length: int) -> np.ndarray:
        """Materialize the slices as rows of a float64 matrix."""
        windows = sliding_window_view(lists.values.to_numpy(), length)
        return windows[self.starts(lists)].astype(np.float64)


def to_list_array(
    matrix: np.ndarray, missing: np.ndarray | None = None
) -> pa.ListArray:
    """Convert each matrix row to an Arrow list, with null elements where ``missing`` is set."""
    num_rows, width = matrix.shape
    values = pa.array(matrix.ravel(), mask=None if missing is None else missing.ravel())
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, values
    )
