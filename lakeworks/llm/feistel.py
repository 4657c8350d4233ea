"""Keyed pseudorandom permutations over integer ranges of any size.

Uses a Feistel network with cycle walking, following Black and Rogaway, "Ciphers with Arbitrary
Finite Domains" (2002).
"""

import hmac
from hashlib import shake_256
from math import isqrt

_ROUNDS = 10


class Permutation:
    """A permutation of ``range(size)``, independent for each key, context and size."""

    def __init__(self, key: bytes, context: str, size: int) -> None:
        self._size = size
        self._side = isqrt(size - 1) + 1
        self._secret = hmac.digest(key, f"{context}:{size:x}".encode(), "sha256")

    def forward(self, value: int) -> int:
        """Apply the permutation to ``value``."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + self._noise(round_index, right)) % self._side,
                )
            if (value := left * self._side + right) < self._size:
                return value

    def backward(self, value: int) -> int:
        """Apply the inverse permutation to ``value``."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - self._noise(round_index, left)
                ) % self._side, left
            if (value := left * self._side + right) < self._size:
                return value

    def rotate(self, value: int, steps: int) -> int:
        """Shift ``value`` cyclically in the permuted order; a single step has no fixed points."""
        return self.backward((self.forward(value) + steps) % self._size)

    def _noise(self, round_index: int, half: int) -> int:
        num_bytes = self._side.bit_length() // 8 + 1
        # The extra bytes make the modulo bias negligible.
        digest = shake_256(
            self._secret + bytes([round_index]) + half.to_bytes(num_bytes)
        ).digest(num_bytes + 8)
        return int.from_bytes(digest)
