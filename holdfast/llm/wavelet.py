"""Wavelet matrix over a token sequence (Claude, Navarro and Ordóñez, 2015).

Tokens are assigned codes by descending frequency. The first bit-plane stores each code's most significant bit.
Codes are then stably partitioned by that bit, zeros first, and the next plane stores their next bit in that order.
Positions are mapped between planes with bit rank queries, which a small rank directory speeds up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([2**n_bits - 1 for n_bits in range(65)], np.uint64)


@dataclass(frozen=True)
class WaveletMatrix:
    """Supports ``access``, ``rank`` and ``select`` queries without decoding the sequence.

    Attributes:
        length: Number of tokens.
        alphabet: Lookup table from code to token id.
        planes: Bit-planes as little-endian words, indexed by plane, 512-bit block and word.
        directory: For each plane, the number of set bits before each block, followed by the total.
    """

    length: int
    alphabet: np.ndarray
    planes: np.ndarray
    directory: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes = token_to_code[tokens]

        depth = max(1, (len(alphabet) - 1).bit_length())
        n_blocks = len(tokens) // _BLOCK_BITS + 1
        packed = np.zeros((depth, n_blocks * _BLOCK_BITS // 8), np.uint8)
        for plane in range(depth):
            bits = (codes & (1 << (depth - 1 - plane))) != 0
            packed[plane, : (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])

        planes = packed.view("<u8").reshape(depth, n_blocks, -1)
        directory = np.zeros((depth, n_blocks + 1), "<u4")
        directory[:, 1:] = np.bitwise_count(planes).sum(axis=2).cumsum(axis=1)
        return cls(len(tokens), alphabet.astype("<u4"), planes, directory)

    @classmethod
    def from_buffers(
        cls, length: int, alphabet: bytes, planes: bytes, directory: bytes
    ) -> WaveletMatrix:
        """Load a matrix from its three arrays, serialized with ``tobytes``."""
        n_blocks = length // _BLOCK_BITS + 1
        return cls(
            length,
            np.frombuffer(alphabet, "<u4"),
            np.frombuffer(planes, "<u8").reshape(-1, n_blocks, len(_WORD_STARTS)),
            np.frombuffer(directory, "<u4").reshape(-1, n_blocks + 1),
        )

    def decode(self) -> np.ndarray:
        """Decode the full sequence by reversing the partitioning from the last plane to the first."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            n_zeros = self.length - np.count_nonzero(bits)
            merged = np.empty_like(codes)
            merged[np.flatnonzero(~bits)] = codes[:n_zeros]
            merged[np.flatnonzero(bits)] = codes[n_zeros:] | (1 << shift)
            codes = merged
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in range(len(self.planes)):
            bits = (
                self.planes[plane].view(np.uint8).ravel()[positions >> 3]
                >> (positions & 7)
                & 1
            )
            codes = 2 * codes + bits
            positions = self._down(plane, positions, bits)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        bits = self._bits_of(token)
        if not bits:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._bottom(bits, np.append(positions, 0))
        return leaf_positions[:-1] - leaf_positions[-1]

    def select(self, token: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of ``token``, all of which must exist."""
        bits = self._bits_of(token)
        positions = self._bottom(bits, np.zeros(1, np.int64)) + occurrences
        for plane, bit in reversed(list(enumerate(bits))):
            positions = self._select_bits(
                plane, bit, positions - bit * self._zeros(plane)
            )
        return positions

    def _bits_of(self, token: int) -> list[int]:
        """Return a token's code bits, most significant first, or an empty list if the token is absent."""
        codes = np.flatnonzero(self.alphabet == token).tolist()
        return [
            code >> shift & 1
            for code in codes
            for shift in reversed(range(len(self.planes)))
        ]

    def _zeros(self, plane: int) -> int:
        return self.length - int(self.directory[plane, -1])

    def _down(
        self, plane: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        blocks, offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_words = self.planes[plane, blocks] & _LOW_BIT_MASKS.take(
            offsets[:, None] - _WORD_STARTS, mode="clip"
        )
        n_ones = self.directory[plane, blocks] + np.bitwise_count(prefix_words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bits, self._zeros(plane) + n_ones, positions - n_ones)

    def _bottom(self, bits: list[int], positions: np.ndarray) -> np.ndarray:
        for plane, bit in enumerate(bits):
            positions = self._down(plane, positions, bit)
        return positions

    def _select_bits(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        n_ones = self.directory[plane].astype(np.int64)
        block_ranks = n_ones if bit else _BLOCK_BITS * np.arange(len(n_ones)) - n_ones
        blocks, inverse = np.unique(
            np.searchsorted(block_ranks, ranks, "right") - 1, return_inverse=True
        )
        matches = np.flatnonzero(
            np.unpackbits(self.planes[plane, blocks].view(np.uint8), bitorder="little")
            == bit
        )
        n_skipped = block_ranks[blocks + 1] - np.cumsum(
            block_ranks[blocks + 1] - block_ranks[blocks]
        )
        return (
            _BLOCK_BITS * blocks[inverse]
            + matches[ranks - n_skipped[inverse]] % _BLOCK_BITS
        )
