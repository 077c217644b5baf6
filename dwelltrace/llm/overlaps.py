"""Exact pairwise intersection sizes for the sets in one tile."""

from __future__ import annotations

import numpy as np

_ELEMENT_BATCH_SIZE = 4_096


def compute_intersection_sizes(
    sets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between `sets[left]` and `sets[right]`.

    Multiplies incidence matrices over the elements that occur in more than one set, in batches of
    bounded size. The entry for a set paired with itself is undefined.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    is_run_start = np.ones(len(elements) + 1, bool)
    is_run_start[1:-1] = elements[order[1:]] != elements[order[:-1]]
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1

    sizes = np.zeros((len(left), len(right)), np.int64)
    column_count = columns[-1] + 1 if len(columns) else 0
    for start in range(0, column_count, _ELEMENT_BATCH_SIZE):
        width = min(_ELEMENT_BATCH_SIZE, column_count - start)
        batch = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[set_ids[batch], columns[batch] - start] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes
