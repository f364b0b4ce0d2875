"""Index-level and answer-level skipping for set comparisons within a task.

Both are from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).
"""

import numpy as np

from tablewright.llm.arrays import segment_ids, concat_ranges, run_offsets
from tablewright.llm.shingles import JaccardThreshold

_SHINGLES_PER_PRODUCT = 2048


def probe_posting_lists(
    list_ids: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    threshold: JaccardThreshold,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of entries in the same posting list that pass the length and positional filters.

    Entries must be sorted by list, set size and shingle position; entries with the same list and size form a block.
    Each entry probes the preceding entries in blocks of a compatible size. A shingle too late in a set leaves too
    few others to reach the required overlap, so the rest of the block is skipped from the first such position.
    """
    block_bounds = run_offsets(list_ids, sizes)
    block_starts = block_bounds[:-1]
    block_ids = segment_ids(np.diff(block_bounds))
    block_keys = list_ids[block_starts] << 32 | sizes[block_starts]
    first_block = np.searchsorted(
        block_keys, list_ids << 32 | threshold.smallest_partner(sizes)
    )
    probe = segment_ids(block_ids - first_block + 1)
    block = concat_ranges(first_block, block_ids - first_block + 1)

    probe_size = sizes[probe]
    candidate_size = sizes[block_starts[block]]
    suffix_overlap = threshold.overlap(
        probe_size, candidate_size
    ) - threshold.witnesses(candidate_size)
    skip_from = np.searchsorted(
        (block_ids << 32) + positions, (block << 32) + candidate_size - suffix_overlap
    )
    n_candidates = np.maximum(np.minimum(skip_from, probe) - block_starts[block], 0)
    n_candidates[positions[probe] >= probe_size - suffix_overlap] = 0
    return np.repeat(probe, n_candidates), concat_ranges(
        block_starts[block], n_candidates
    )


def compute_overlaps_via_pivot(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact overlap of each ``left`` set with each ``right`` set, given concatenated sorted sets.

    Only the first set, the pivot, is intersected with the others. Every other set's overlaps are derived from the
    pivot's by correcting for added and missing shingles, of which near-duplicates have few.
    """
    pivot = shingles[: sizes[0]]
    set_ids = segment_ids(sizes)
    positions = np.minimum(np.searchsorted(pivot, shingles), len(pivot) - 1)
    in_pivot = pivot[positions] == shingles
    pivot_overlaps = np.bincount(set_ids[in_pivot], minlength=len(sizes))

    is_missing = np.ones((len(sizes), len(pivot)), bool)
    is_missing[set_ids[in_pivot], positions[in_pivot]] = False
    missing_set_ids, missing_positions = np.nonzero(is_missing)
    diff_shingles = np.append(shingles[~in_pivot], pivot[missing_positions])
    diff_set_ids = np.append(set_ids[~in_pivot], missing_set_ids)
    # Subtract all pivot shingles missing from the left set, then add one for each difference the right set shares.
    base_overlaps = pivot_overlaps[right] - (len(pivot) - pivot_overlaps[left])[:, None]
    return base_overlaps + _count_shared_changes(
        diff_shingles, diff_set_ids, len(sizes), left, right
    )


def _count_shared_changes(
    diff_shingles: np.ndarray,
    diff_set_ids: np.ndarray,
    n_sets: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """For each pair of left and right sets, count the shingles on which both differ from the pivot."""
    order = np.argsort(diff_shingles)
    bounds = run_offsets(diff_shingles[order])
    is_shared = np.diff(bounds) > 1
    starts = bounds[:-1][is_shared]
    counts = np.diff(bounds)[is_shared]

    unshared_counts = np.bincount(
        diff_set_ids[order[bounds[:-1][~is_shared]]], minlength=n_sets
    )
    shared_counts = (left[:, None] == right) * unshared_counts[right]
    for offset in range(0, len(starts), _SHINGLES_PER_PRODUCT):
        chunk = slice(offset, offset + _SHINGLES_PER_PRODUCT)
        incidence = np.zeros((n_sets, len(starts[chunk])), np.float32)
        incidence[
            diff_set_ids[order[concat_ranges(starts[chunk], counts[chunk])]],
            segment_ids(counts[chunk]),
        ] = 1
        shared_counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return shared_counts


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node id in its connected component."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while not np.array_equal(
        roots, min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)
    ):
        np.minimum.at(min_roots, roots, min_roots.copy())
        roots = min_roots[min_roots]
    return roots
