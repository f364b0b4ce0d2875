"""Find word windows within a small edit distance of query windows, using the CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a window: each step emits the current
word, then advances or stays according to a random bit determined by the step and that word. Walks over similar windows
resynchronize soon after an edit, so a small edit distance becomes a small Hamming distance. A few sampled steps then
form a locality-sensitive hashing (LSH) key, and independent repetitions reduce the chance of a false negative.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tablewright.llm.arrays import lengths_to_offsets, mix64, concat_ranges

# Each word hash provides 64 random bits, and a walk takes up to 1.75 steps per word.
MAX_WINDOW_WORDS = 32
MAX_REPETITIONS = 1000

_STEPS_PER_WORD = 1.75
_SAMPLED_STEPS = 4
_SCREENED_STEPS = 2
_TRIALS = 1000


class WalkInput:
    """Word hashes and their random bits (``coins``), padded so that no walk can go out of bounds."""

    def __init__(self, words: np.ndarray) -> None:
        self.count = len(words)
        self.words = np.concatenate([words, np.zeros(64, np.uint64)])
        byte_rows = self.words.view(np.uint8).reshape(-1, 8).T.copy()
        self.coins = [
            (row >> bit & 1).view(bool) for row in byte_rows for bit in range(8)
        ]


@dataclass(frozen=True)
class Repetition:
    """One LSH repetition: an embedding, its sampled steps and the resulting keys of the query windows."""

    legs: list[
        list[int]
    ]  # bit indices used by the walk segment leading to each sampled step
    screen: (
        np.ndarray
    )  # bitmap of the query windows' partial keys, used to prune non-matching walks early
    keys: np.ndarray  # sorted
    marks: (
        np.ndarray
    )  # for each key, the position of its first sampled word in the query words

    @classmethod
    def of(
        cls,
        segments: list[list[int]],
        queries: WalkInput,
        starts: np.ndarray,
        size: int,
    ) -> tuple[Self, np.ndarray]:
        """Embed the windows at ``starts`` and return the repetition with a mask of the windows that have a key.

        A walk that runs past the end of its window produces no key.
        """
        positions = starts
        keys = np.zeros(len(starts), np.uint64)
        samples = []
        bitmap = np.zeros(1 << (32 * len(starts)).bit_length(), bool)
        for segment in segments:
            positions, keys = _advance_walk(queries, segment, positions, keys)
            samples.append(positions)
            if len(samples) <= _SCREENED_STEPS:
                bitmap[_slots(keys, bitmap)] = True
        in_window = positions < starts + size
        order = np.argsort(keys[in_window])
        return (
            cls(segments, bitmap, keys[in_window][order], samples[0][in_window][order]),
            in_window,
        )

    def collisions(self, text: WalkInput) -> tuple[np.ndarray, np.ndarray]:
        """Embed the window starting at every word of ``text`` and find key collisions with the query windows.

        For each collision, return the position of the first sampled word in the text and in the queries. Walks that
        meet stay merged, so up to the first sample it is enough to track which positions are occupied.
        """
        occupied = np.arange(len(text.words), dtype=np.int32) < text.count
        for bit in self.legs[0]:
            advancing = occupied & text.coins[bit]
            occupied ^= advancing
            occupied[1:] |= advancing[:-1]
        anchors = positions = np.flatnonzero(occupied[: text.count])
        keys = text.words.take(positions)
        for n_sampled, segment in enumerate(self.legs[1:], 1):
            if n_sampled <= _SCREENED_STEPS:
                candidates = np.flatnonzero(self.screen.take(_slots(keys, self.screen)))
                anchors = anchors.take(candidates)
                positions = positions.take(candidates)
                keys = keys.take(candidates)
            positions, keys = _advance_walk(text, segment, positions, keys)
        begin = np.searchsorted(self.keys, keys)
        end = np.searchsorted(self.keys, keys, "right")
        return (
            np.repeat(anchors, end - begin),
            self.marks[concat_ranges(begin, end - begin)],
        )


def repetitions(
    queries: WalkInput,
    starts: np.ndarray,
    size: int,
    max_edit_ratio: float,
    target_recall: float,
) -> Iterator[Repetition]:
    """Yield repetitions until ``target_recall`` is reached on synthetic windows with the maximum allowed edits.

    Also continue until every query window has a key, so an exact copy is always found.
    """
    rng = np.random.default_rng(size)
    originals = rng.integers(0, 1 << 64, (_TRIALS, size), np.uint64)
    edited_windows = [
        _simulate_edits(rng, window, math.ceil(max_edit_ratio * size))
        for window in originals
    ]
    trial_windows = WalkInput(originals.ravel())
    trial_text = WalkInput(np.concatenate(edited_windows))
    trial_starts = lengths_to_offsets(np.full(_TRIALS, size))[:-1]

    found = np.zeros(_TRIALS, bool)
    has_key = np.zeros(len(starts), bool)
    for _ in range(MAX_REPETITIONS):
        segments = _sample_walk_segments(rng, size)
        trial, _ = Repetition.of(segments, trial_windows, trial_starts, size)
        found[trial.collisions(trial_text)[1] // size] = True
        repetition, in_window = Repetition.of(segments, queries, starts, size)
        has_key |= in_window
        yield repetition
        if found.mean() >= target_recall and has_key.all():
            return
    raise ValueError(
        f"{MAX_REPETITIONS} repetitions reach a recall of only {found.mean():.2f}; allow fewer edits"
    )


def _sample_walk_segments(rng: np.random.Generator, size: int) -> list[list[int]]:
    """Generate the segments of a random walk over windows of ``size`` words, sampling one step per quarter."""
    n_steps = int(_STEPS_PER_WORD * size)
    step_ranges = np.array_split(np.arange(n_steps), min(_SAMPLED_STEPS, n_steps))
    segments = np.split(
        rng.permutation(64), [rng.choice(step_range) for step_range in step_ranges]
    )
    return [segment.tolist() for segment in segments[:-1]]


def _advance_walk(
    walk_input: WalkInput, segment: list[int], positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance each walk to the next sampled step and hash the word at that position into its key."""
    positions = positions.copy()
    for bit in segment:
        positions += walk_input.coins[bit].take(positions)
    return positions, mix64(keys) + walk_input.words.take(positions)


def _slots(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return (keys & len(bitmap) - 1).view(np.int64)


def _simulate_edits(
    rng: np.random.Generator, window: np.ndarray, n_edits: int
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions to the window, and prepend some unrelated words."""
    words = window.tolist()
    random_words = rng.integers(0, 1 << 64, n_edits + 8, np.uint64).tolist()
    for relative_position, edit_type in zip(
        rng.random(n_edits), rng.integers(0, 3, n_edits), strict=True
    ):
        position = int(relative_position * len(words))
        n_removed, n_added = ((1, 1), (0, 1), (1, 0))[edit_type]
        words[position : position + n_removed] = [random_words.pop()] * n_added
    return np.array(random_words + words, np.uint64)
