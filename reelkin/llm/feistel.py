"""A keyed permutation of the integers below an arbitrary bound (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence

ROUNDS = 10


class FeistelCipher:
    """A format-preserving cipher based on a Feistel network. Set ``backwards`` to decrypt."""

    def __init__(self, key: bytes, backwards: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._step = -1 if backwards else 1

    def permute(self, value: int, bound: int, tweak: str) -> int:
        """Map ``value`` to another integer below ``bound``; ``tweak`` selects the permutation.

        Each value maps to its successor in a secret cyclic order, which avoids fixed points.
        """
        seed = self._key + f"{tweak}:{bound:x}:".encode()
        position = _cycle_walk(seed, value, bound, backwards=False)
        return _cycle_walk(seed, (position + self._step) % bound, bound, backwards=True)

    def permute_digits(
        self, digits: Sequence[int], bases: Sequence[int], tweak: str
    ) -> list[int]:
        """Permute a mixed-radix number, given its digits and the base of each position."""
        value = 0
        for digit, base in zip(digits, bases):
            value = value * base + digit
        value = self.permute(value, math.prod(bases), tweak)
        permuted = []
        for base in reversed(bases):
            value, digit = divmod(value, base)
            permuted.append(digit)
        return permuted[::-1]


def _cycle_walk(seed: bytes, value: int, bound: int, backwards: bool) -> int:
    """Apply the Feistel network repeatedly until the result is below ``bound``.

    The network's domain size is the smallest perfect square that is at least ``bound``.
    """
    modulus = math.isqrt(bound - 1) + 1
    digest_size = modulus.bit_length() // 8 + 16

    def round_function(round_idx: int, half: int) -> int:
        return int.from_bytes(
            hashlib.shake_256(seed + b"%x:%x" % (round_idx, half)).digest(digest_size)
        )

    while True:
        left, right = divmod(value, modulus)
        if backwards:
            for round_idx in reversed(range(ROUNDS)):
                left, right = (right - round_function(round_idx, left)) % modulus, left
        else:
            for round_idx in range(ROUNDS):
                left, right = right, (left + round_function(round_idx, right)) % modulus
        value = left * modulus + right
        if value < bound:
            return value
