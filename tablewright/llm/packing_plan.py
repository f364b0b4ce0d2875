"""Sequence packing plans computed from a histogram of chunk lengths.

Implements the histogram packing of Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Its
cost depends only on the window size, not on the number of documents.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

from tablewright.llm.arrays import concat_ranges

MAX_COMBINATIONS = 2_000_000


class Pattern(NamedTuple):
    """The chunk lengths in a packed sequence, and the number of sequences with that layout."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(histogram: np.ndarray, depth: int = 3) -> list[Pattern]:
    """Return patterns that pack exactly ``histogram[n]`` chunks of each length n in windows of ``len(histogram) - 1``.

    Enumerates all combinations of up to ``depth`` lengths that fill the window and fits their repeat counts
    to the histogram. The counts are rounded, and any remaining chunks are packed greedily.
    """
    combinations = enumerate_full_combinations(
        np.flatnonzero(histogram), len(histogram) - 1, depth
    )
    # Weight by length, since a long leftover chunk wastes more space than a short one.
    repeats = fit_repeats(
        combinations, histogram, weights=np.arange(len(histogram)) / len(histogram)
    )

    remaining, patterns = histogram.copy(), []
    for index in sorted(np.flatnonzero(repeats), key=lambda i: -repeats[i]):
        lengths = combinations[index][combinations[index] > 0]
        unique_lengths, occurrences = np.unique(lengths, return_counts=True)
        if count := min(
            round(repeats[index]), int((remaining[unique_lengths] // occurrences).min())
        ):
            remaining[unique_lengths] -= count * occurrences
            patterns.append(Pattern(tuple(lengths.tolist()), count))
    return patterns + best_fit(remaining)


def enumerate_full_combinations(
    lengths: np.ndarray, window: int, depth: int
) -> np.ndarray:
    """List all combinations of up to ``depth`` sorted lengths that fill the window, as descending zero-padded rows."""
    choices = np.union1d(lengths, [0])
    rows = np.empty((1, 0), np.int64)
    free_space = np.array([window])
    max_length = np.array([window])
    for slots_left in range(depth, 0, -1):
        starts = np.searchsorted(choices, -(-free_space // slots_left))
        counts = np.maximum(
            np.searchsorted(choices, np.minimum(free_space, max_length), "right")
            - starts,
            0,
        )
        if counts.sum() > MAX_COMBINATIONS:
            raise ValueError(
                f"a window of {window} has too many combinations of {depth} lengths; lower the depth"
            )
        max_length = choices[concat_ranges(starts, counts)]
        rows = np.column_stack([np.repeat(rows, counts, axis=0), max_length])
        free_space = np.repeat(free_space, counts) - max_length
    return rows


def fit_repeats(
    combinations: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit repeat counts to the length histogram by weighted non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. ``weights[0]`` must be 0, since length 0 represents padding.
    """
    basis = _Basis(combinations, histogram, weights)
    slot_lengths = combinations.T.copy()
    repeats = np.empty(0)
    tolerance = max(1e-4, 1e-9 * histogram.max(initial=0))
    for _ in range(10 * len(histogram) if len(combinations) else 0):
        planned = np.bincount(
            combinations[basis.members].ravel(),
            np.repeat(repeats, len(slot_lengths)),
            len(histogram),
        )
        gains = (weights * (histogram - planned))[slot_lengths].sum(axis=0)
        if gains.max() < tolerance or not basis.add(int(gains.argmax())):
            break
        repeats = np.append(repeats, 0)
        unconstrained = basis.solve()
        # Step towards the unconstrained solution, removing each combination from the basis when its count reaches 0.
        while len(negative := np.flatnonzero(unconstrained < 0)):
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            leaving_index = negative[step_sizes.argmin()]
            repeats = np.delete(
                repeats + step_sizes.min() * (unconstrained - repeats), leaving_index
            )
            basis.remove(leaving_index)
            unconstrained = basis.solve()
        repeats = unconstrained
    solution = np.zeros(len(combinations))
    solution[basis.members] = repeats
    return solution


class _Basis:
    """Linearly independent combinations, with a factor R such that R R' is the inverse of their normal matrix.

    Updating R incrementally is quadratic in the basis size, whereas solving from scratch would be cubic.
    """

    def __init__(
        self, combinations: np.ndarray, histogram: np.ndarray, weights: np.ndarray
    ) -> None:
        self.members = np.empty(0, np.int64)
        self._combinations = combinations
        self._weights = weights
        self._targets = (weights * histogram)[combinations].sum(axis=1)
        self._space = np.zeros((len(histogram), len(histogram)))

    @property
    def _root(self) -> np.ndarray:
        return self._space[: len(self.members), : len(self.members)]

    def solve(self) -> np.ndarray:
        return self._root @ (self._targets[self.members] @ self._root)

    def add(self, member: int) -> bool:
        """Add a combination, or return False if it is numerically linearly dependent on the basis."""
        lengths = self._combinations[member]
        column = self._weights * np.bincount(lengths, minlength=len(self._weights))
        projection = column[self._combinations[self.members]].sum(axis=1) @ self._root
        squared_residual = column[lengths].sum() - projection @ projection
        if squared_residual < 1e-12:
            return False
        new_column = np.append(-(self._root @ projection), 1) / np.sqrt(
            squared_residual
        )
        self.members = np.append(self.members, member)
        self._root[-1] = 0
        self._root[:, -1] = new_column
        return True

    def remove(self, index: int) -> None:
        """Use a Householder reflection to zero this member's row of R except for the last column, then drop both."""
        root = self._root
        reflector = root[index].copy()
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        root -= np.outer(root @ reflector, reflector * (2 / (reflector @ reflector)))
        root[index:-1] = root[index + 1 :]
        self.members = np.delete(self.members, index)


def best_fit(histogram: np.ndarray) -> list[Pattern]:
    """Pack chunks using best-fit decreasing, filling identical sequences as a batch."""
    window = len(histogram) - 1
    by_free_space: list[tuple[int, Pattern]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(by_free_space, length, key=lambda entry: entry[0])
            free_space, pattern = (
                by_free_space.pop(index)
                if index < len(by_free_space)
                else (window, Pattern((), remaining))
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(pattern.repeats, remaining // per_sequence)
            insort(
                by_free_space,
                (
                    free_space - per_sequence * length,
                    Pattern(pattern.lengths + (length,) * per_sequence, n_filled),
                ),
            )
            if pattern.lengths and n_filled < pattern.repeats:
                insort(
                    by_free_space,
                    (free_space, Pattern(pattern.lengths, pattern.repeats - n_filled)),
                )
            remaining -= per_sequence * n_filled
    return [pattern for _, pattern in by_free_space]
