"""Keyed permutations of integer ranges of any size, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from hashlib import sha256, shake_256
from math import isqrt, prod
from typing import TypeVar

Symbol = TypeVar("Symbol")

ROUNDS = 10


def _int_to_bytes(value: int) -> bytes:
    return value.to_bytes((value.bit_length() + 7) // 8)


class _FeistelNetwork:
    """A pseudo-random permutation of `range(size)`, built on the smallest square domain that contains it."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size, self._side = size, isqrt(size - 1) + 1
        self._keyed = shake_256(
            b"".join(
                sha256(part).digest()
                for part in (key, tweak.encode(), _int_to_bytes(size))
            )
        )

    def _round(self, round_index: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(bytes([round_index]) + _int_to_bytes(half))
        return int.from_bytes(hasher.digest(self._side.bit_length() // 8 + 16))

    def forward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + self._round(round_index, right)) % self._side,
                )
            if (value := left * self._side + right) < self._size:
                return value

    def backward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - self._round(round_index, left)
                ) % self._side, left
            if (value := left * self._side + right) < self._size:
                return value


@dataclass(frozen=True)
class Cipher:
    """A format-preserving cipher that avoids fixed points by mapping each value to the next in a keyed cyclic order.

    A `step` of -1 inverts a step of 1. Each `tweak` selects an independent order.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def number(self, value: int, size: int, tweak: str) -> int:
        """Map `value` to a different integer in `range(size)`."""
        network = _FeistelNetwork(self.key, tweak, size)
        return network.backward((network.forward(value) + self.step) % size)

    def symbols(
        self,
        values: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list[Symbol]:
        """Map `values` to a different sequence, taking each symbol from the alphabet for its position."""
        rank = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(value)
        rank = self.number(rank, prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
