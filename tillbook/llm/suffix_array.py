"""Suffix arrays of token streams by prefix doubling (Manber and Myers 1990; Larsson and Sadakane 2007)."""

import numpy as np

from tillbook.llm.arrays import duplicate_run_mask, run_start_indices, run_start_mask


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of all suffixes, sorted by their first `depth` tokens and then by position.

    The second array is a mask marking the start of each group of equal prefixes. A group holds all occurrences
    of one substring of `depth` tokens. Each doubling step sorts only the suffixes that are still tied.
    """
    size = len(tokens)
    order = np.argsort(tokens, kind="stable")
    is_group_start = run_start_mask(tokens[order])
    ranks = np.zeros(size + 1, np.int64)
    sorted_depth = 1
    while sorted_depth < depth and len(
        tied := np.flatnonzero(duplicate_run_mask(is_group_start))
    ):
        ranks[order] = run_start_indices(is_group_start) + 1
        step = min(sorted_depth, depth - sorted_depth)
        starts = order[tied]
        keys = ranks[starts] * (size + 1) + ranks[np.minimum(starts + step, size)]
        key_order = np.argsort(keys, kind="stable")
        order[tied], is_group_start[tied] = starts[key_order], run_start_mask(
            keys[key_order]
        )
        sorted_depth += step
    return order, is_group_start


class SharedNgrams:
    """A suffix array index that groups identical n-grams of `length` tokens across concatenated streams.

    `stream_ids` gives the stream of each token and must be ascending. Each stream must end with a unique sentinel.
    """

    def __init__(self, tokens: np.ndarray, stream_ids: np.ndarray, length: int):
        order, is_group_start = suffix_array(tokens, length)
        self._run_at = np.empty(len(tokens), np.int64)
        self._run_at[order] = np.cumsum(is_group_start) - 1
        first_in_stream = order[is_group_start | run_start_mask(stream_ids[order])]
        self._runs = self._run_at[first_in_stream]
        self._streams = stream_ids[first_in_stream]

    def count(self, stream_mask: np.ndarray) -> np.ndarray:
        """For each position, count the streams selected by `stream_mask` that contain the n-gram starting there."""
        return np.bincount(
            self._runs[stream_mask[self._streams]], minlength=len(self._runs)
        )[self._run_at]
