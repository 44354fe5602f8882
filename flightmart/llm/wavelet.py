"""A wavelet matrix, which stores a sequence of ids as bit planes and supports access, rank and select without decoding.

See Claude, Navarro and Ordóñez, "The wavelet matrix: An efficient wavelet tree for large alphabets" (2015).
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64

# Ids are partitioned in chunks that fit in the CPU cache.
_CHUNK_BITS = 2**15


class BitPlane:
    """A packed bit vector with a rank directory of cumulative popcounts per block, at 12.5% space overhead."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array, padding it so that the position one past the end is always addressable."""
        num_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(num_bytes, b"\0"),
            len(bits),
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.append(
            0, np.cumsum(np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64))
        )

    @property
    def zeros(self) -> int:
        """The number of unset bits."""
        return self.length - int(self._ones_before[-1])

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the moves of a stable partition that places all zeros before all ones.

        Each move is (source chunk, indices within the chunk, destination slice), one per chunk and bit value.
        """
        write_offsets = [0, self.zeros]
        for start in range(0, self.length, _CHUNK_BITS):
            packed = np.frombuffer(self.packed, np.uint8, offset=start // 8)
            bits = np.unpackbits(
                packed, count=min(_CHUNK_BITS, self.length - start), bitorder="little"
            )
            for bit in (0, 1):
                indices = np.flatnonzero(bits == bit)
                yield slice(start, start + _CHUNK_BITS), indices, slice(
                    write_offsets[bit], write_offsets[bit] + len(indices)
                )
                write_offsets[bit] += len(indices)

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        prefix_words = np.where(
            widths > 0, self._blocks[block_indices] << (64 - widths) % 64, 0
        )
        return self._ones_before[block_indices] + np.bitwise_count(prefix_words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block_indices = block_ranks.searchsorted(ranks, side="right") - 1
        matches = (
            np.unpackbits(
                self._blocks[block_indices].view(np.uint8), axis=1, bitorder="little"
            )
            == bit
        )
        is_before_target = (
            matches.cumsum(axis=1, dtype=np.int16)
            <= (ranks - block_ranks[block_indices])[:, None]
        )
        return block_indices * _BLOCK_BITS + is_before_target.sum(axis=1)


class WaveletMatrix:
    """Stores one plane per id bit, most significant first. Each level stably partitions the ids, zeros before ones."""

    def __init__(self, planes: list[BitPlane]):
        self.planes = planes
        self.length = planes[0].length
        self._levels = list(zip(planes, reversed(range(len(planes)))))

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from non-negative ids."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        buffer = np.empty_like(ids)
        for shift in reversed(range(max_id.bit_length())):
            planes.append(BitPlane.of(np.bitwise_and(ids, 1 << shift, out=buffer) != 0))
            for chunk, indices, destination in planes[-1].moves():
                buffer[destination] = ids[chunk].take(indices)
            ids, buffer = buffer, ids
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting the partitions from the last plane to the first."""
        ids, buffer = np.zeros(
            (2, self.length), np.min_scalar_type(2 ** len(self.planes) - 1)
        )
        for plane, shift in reversed(self._levels):
            ids, buffer = buffer, ids
            buffer[plane.zeros :] |= 1 << shift
            for chunk, indices, destination in plane.moves():
                ids[chunk][indices] = buffer[destination]
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane, shift in self._levels:
            bits = plane.bits(positions)
            ids |= bits << shift
            positions = _descend(plane, positions, bits)
        return ids

    def rank(self, ids: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        """Count the occurrences of each id before the corresponding position in ``ends``."""
        counts = self._bottom(ids, np.broadcast_to(ends, ids.shape)) - self._bottom(
            ids, np.zeros_like(ids)
        )
        return np.where(ids >> len(self.planes) == 0, counts, 0)

    def select(self, token_id: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``token_id`` for each zero-based k in ``ranks``."""
        positions = self._bottom(np.array([token_id]), np.array([0])) + ranks
        for plane, shift in reversed(self._levels):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _bottom(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the bottom level, where equal ids are contiguous, by following the bits of ``ids``."""
        for plane, shift in self._levels:
            positions = _descend(plane, positions, ids >> shift & 1)
        return positions


def _descend(plane: BitPlane, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
    ones_before = plane.rank(positions)
    return np.where(bits, plane.zeros + ones_before, positions - ones_before)
