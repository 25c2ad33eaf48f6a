"""A keyed permutation of 0 .. n - 1 that any task can evaluate without a lookup table."""

from dataclasses import dataclass

import numpy as np

from cabstand.llm.arrays import splitmix64

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the smallest power-of-four domain that covers ``size``.

    Out-of-range results are permuted again until they fall in range (cycle-walking), which takes
    fewer than four passes on average and keeps the mapping bijective.
    """

    size: int
    key: int

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        left = values >> half_bits
        right = values & 2**half_bits - 1
        for round_key in round_keys:
            left, right = right, left ^ splitmix64(right + round_key) >> 64 - half_bits
        return right << half_bits | left

    def _walk(self, values: np.ndarray, direction: int) -> np.ndarray:
        values = np.array(values, dtype=np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must lie in 0 .. {self.size - 1}")
        seed = splitmix64(np.array([self.key % 2**64], np.uint64))
        round_keys = splitmix64(seed + np.arange(1, _ROUNDS + 1, dtype=np.uint64))[
            ::direction
        ]
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, 1)

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, -1)
