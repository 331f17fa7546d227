"""A keyed, format-preserving permutation of integer ranges or lists with per-position alphabets.

See Black and Rogaway, "Ciphers with arbitrary finite domains", 2002. This is intended for
pseudonymization; it is not a certified cipher.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

_PASSES = 10
_BLOCK_PLACES = 256


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network that applies the permutations derived from `key`, or their inverses."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute `value` within `range(size)`. Each `tweak` selects an independent permutation."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{size:x}:".encode()
        )
        while True:
            halves = list(divmod(value, modulus))
            for step in reversed(range(_PASSES)) if self.inverse else range(_PASSES):
                round_hash = keyed_hash.copy()
                round_hash.update(f"{step}:{halves[1 - step % 2]:x}".encode())
                shift = int.from_bytes(
                    round_hash.digest(modulus.bit_length() // 8 + 16)
                )
                halves[step % 2] = (
                    halves[step % 2] + (-shift if self.inverse else shift)
                ) % modulus
            value = halves[0] * modulus + halves[1]
            # Cycle walking: modulus**2 can exceed `size`, so repeat until the value is in range.
            if value < size:
                return value

    def choices(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute the space of lists whose i-th item comes from `alphabets[i]`, in linear time.

        Long lists are processed in chained blocks, each tweaked by its neighbour, left to right and
        then right to left. Every output item therefore depends on the entire input.
        """
        if len(symbols) <= _BLOCK_PLACES:
            return self._block(symbols, alphabets, tweak)
        items = list(symbols)
        starts = range(0, len(symbols), _BLOCK_PLACES)
        blocks = [slice(start, start + _BLOCK_PLACES) for start in starts]
        chain = list(pairwise([slice(0), *blocks, *blocks[-2::-1]]))
        for neighbour, block in reversed(chain) if self.inverse else chain:
            block_tweak = (
                f"{tweak} {block.start} {'|'.join(map(str, items[neighbour]))}"
            )
            items[block] = self._block(items[block], alphabets[block], block_tweak)
        return items

    def _block(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        result = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            result.append(alphabet[index])
        return result[::-1]
