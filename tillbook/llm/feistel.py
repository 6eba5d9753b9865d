"""A keyed permutation of an arbitrary integer range (Black and Rogaway, CT-RSA 2002)."""

import numpy as np

from tillbook.llm.arrays import mix64

FEISTEL_ROUNDS = 8


class FeistelPermutation:
    """A pseudo-random permutation of 0 to `size` - 1, computed independently for each index.

    A Feistel network permutes integers of an even bit width. An out-of-range result is passed through
    the network again until it is in range ("cycle walking"), which takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: int):
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._half_mask = np.uint64(2**self._half_bits - 1)
        self._keys = mix64(
            mix64(np.array([key % 2**64], np.uint64))
            + np.arange(FEISTEL_ROUNDS, dtype=np.uint64)
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys)

    def backward(self, permuted_indices: np.ndarray) -> np.ndarray:
        return self._walk(permuted_indices, self._keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(
                f"only the numbers from 0 to {self._size - 1} are permuted"
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds. The output halves are swapped, so reversing the round keys gives the inverse."""
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & self._half_mask)
        return (right << self._half_bits) | left
