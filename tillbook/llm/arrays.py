"""NumPy steps that several operators take inside their tasks."""

import numpy as np

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, OOPSLA 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * MIX64_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX64_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the row before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where the runs of equal rows start, and where the last one ends."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def run_start_indices(starts: np.ndarray) -> np.ndarray:
    """For each row, the first row of its run, given `run_starts`."""
    return np.flatnonzero(starts)[np.cumsum(starts) - 1]


def duplicate_run_mask(starts: np.ndarray) -> np.ndarray:
    """Whether each row shares its run with another, given `run_starts`."""
    return ~(starts & np.roll(starts, -1))


def true_spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def span_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in one of the spans, which may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


class SpanHashes:
    """Polynomial hashes of any spans of a sequence of integers, each in constant time."""

    def __init__(self, values: np.ndarray):
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        self._unshift = np.cumprod(np.full(len(values) + 1, inverse))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        terms = np.cumprod(np.full(len(values), GOLDEN_GAMMA))
        terms *= values.astype(np.uint64, copy=False)
        np.cumsum(terms, out=self._sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (self._sums[stops] - self._sums[starts]) * self._unshift[starts]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of `left[i]` and `right[i]`. `roots` holds the smallest member of each node's set."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(higher := roots[roots], roots):
            roots[:] = higher
