"""Weighted Jaccard similarity of bags (multisets), estimated with BagMinHash signatures or computed exactly.

BagMinHash (Ertl, 2018) assigns a rate-1 Poisson process to each unit of each element's weight and maps its points to
random signature slots. Each slot keeps its minimum. Two bags share the processes of their common weight, so the
probability that they match in a slot is exactly their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from soundmart.llm.arrays import RaggedArray, concat_ranges, splitmix64

_SLOT_BITS = np.uint64(24)
_MATMUL_CHUNK_COLUMNS = 2048


def compute_signatures(bags: RaggedArray, num_slots: int) -> np.ndarray:
    """Compute a signature of `num_slots` slots per bag. Each bag must be a sorted, non-empty row of element hashes.

    Only points below a per-bag threshold are generated. The initial threshold fills all slots with about 90% probability
    and is doubled for bags that still have empty slots, so the cost is the number of distinct elements plus a constant,
    regardless of the weights.
    """
    elements, weights = bags.runs()
    bag_ids = elements.rows()
    slots = np.full((len(bags), num_slots), np.inf)
    thresholds = num_slots * np.log(10 * num_slots) / bags.lengths
    while (has_empty_slots := np.isinf(slots).any(axis=1)).any():
        pending = has_empty_slots[bag_ids]
        _update_slot_minima(
            slots,
            thresholds,
            *_init_poisson_processes(
                bag_ids[pending], elements.values[pending], weights[pending], thresholds
            ),
        )
        thresholds *= 2
    return slots.view(np.uint64)


def _init_poisson_processes(
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> list[np.ndarray]:
    """Return the bag id, seed and first point of each unit-weight process that starts below its bag's threshold.

    The weight axis is split at powers of two, and each range has one process whose rate equals its width. When a range
    is bisected, one half inherits its first point and the sibling half starts a new process from that point. Ranges
    that lie above the element's weight or whose first point exceeds the threshold are pruned entirely.
    """
    num_ranges = np.ceil(np.log2(weights)).astype(np.int64) + 1
    element_idx = np.repeat(np.arange(len(elements)), num_ranges)
    level = concat_ranges(num_ranges)
    low = (1 << level) >> 1
    width = np.maximum(low, 1)
    seed = splitmix64(elements[element_idx], level)
    point = _to_exponential(seed) / width

    processes = []
    while len(element_idx):
        is_active = (low < weights[element_idx]) & (
            point <= thresholds[bag_ids[element_idx]]
        )
        leaf_idx = np.flatnonzero(is_active & (width == 1))
        split_idx = np.flatnonzero(is_active & (width > 1))
        processes.append(
            (bag_ids[element_idx[leaf_idx]], seed[leaf_idx], point[leaf_idx])
        )

        half_width = width[split_idx] // 2
        child_seed = splitmix64(seed[split_idx], 0)
        sibling_seed = splitmix64(seed[split_idx], 1)
        child_offset = half_width * (
            splitmix64(seed[split_idx], 2) & np.uint64(1)
        ).astype(np.int64)
        low = np.concatenate(
            [low[split_idx] + child_offset, low[split_idx] + half_width - child_offset]
        )
        point = np.concatenate(
            [
                point[split_idx],
                point[split_idx] + _to_exponential(sibling_seed) / half_width,
            ]
        )
        element_idx = np.tile(element_idx[split_idx], 2)
        width = np.tile(half_width, 2)
        seed = np.concatenate([child_seed, sibling_seed])
    return [np.concatenate(column) for column in zip(*processes)]


def _update_slot_minima(
    slots: np.ndarray,
    thresholds: np.ndarray,
    bag_ids: np.ndarray,
    seed: np.ndarray,
    point: np.ndarray,
) -> None:
    """Advance each process to its bag's threshold in batches of doubling size, updating the slot minima in place."""
    num_slots, batch_size = slots.shape[1], 1
    while len(bag_ids):
        draws = splitmix64(seed, np.arange(batch_size, 2 * batch_size)[:, None])
        points = np.cumsum(np.vstack([point, _to_exponential(draws)]), axis=0)
        in_range = points <= thresholds[bag_ids]
        slot_idx = (
            (draws & np.uint64(2**_SLOT_BITS - 1)) * np.uint64(num_slots) >> _SLOT_BITS
        ).astype(np.int64)
        np.minimum.at(
            slots.ravel(),
            (bag_ids * num_slots + slot_idx).ravel(),
            np.where(in_range, points, np.inf)[:-1].ravel(),
        )
        active_idx = np.flatnonzero(in_range[-1])
        bag_ids = bag_ids[active_idx]
        seed = seed[active_idx]
        point = points[-1, active_idx]
        batch_size = 2 * batch_size


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert random draws to rate-1 exponential samples, using the bits not reserved for slot selection."""
    return -np.log(
        ((draws >> _SLOT_BITS).view(np.int64) + 0.5) / 2.0 ** (64 - int(_SLOT_BITS))
    )


def exact_similarities(bags: RaggedArray) -> np.ndarray:
    """Compute the pairwise weighted Jaccard similarity matrix for a small block of sorted bags.

    Numbering the occurrences of each element turns a bag into a set, so one matrix product gives all intersection
    sizes. Only elements shared by at least two bags are included in the product.
    """
    occurrence_hashes = splitmix64(bags.values, concat_ranges(bags.runs()[1]))
    _, column, bag_counts = np.unique(
        occurrence_hashes, return_inverse=True, return_counts=True
    )
    is_shared = bag_counts[column] > 1
    row = bags.rows()[is_shared]
    column = (np.cumsum(bag_counts > 1) - 1)[column[is_shared]]
    chunk_ids, column = np.divmod(column, _MATMUL_CHUNK_COLUMNS)

    intersection = np.zeros((len(bags), len(bags)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        incidence = np.zeros((len(bags), _MATMUL_CHUNK_COLUMNS), np.float32)
        incidence[row[chunk_ids == chunk_id], column[chunk_ids == chunk_id]] = 1
        intersection += incidence @ incidence.T
    np.fill_diagonal(intersection, bags.lengths)
    return intersection / (bags.lengths[:, None] + bags.lengths - intersection)
