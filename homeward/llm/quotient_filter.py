"""Counting quotient filters that store full remainders, giving exact counts for keys of any width.

Each key is hashed with an invertible permutation. The leading bits of the result are its *quotient* and the rest its
*remainder*. Only remainders are stored, in sorted order, along with bitmaps of occupied quotients and run ends
(Pandey, Bender, Johnson and Patro, "A General-Purpose Counting Filter", 2017). Filters are built in bulk, so they need
no empty slots. Because they are sorted, they can be range-partitioned by quotient and merged.

Keys are represented as *limbs*: a ``uint64`` array with one row per 64 bits and one column per key.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np

from homeward.llm.passages import mix64

_ODD_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)
# Counts are stored in one byte. This sentinel means the actual count is in the overflow list.
_COUNT_OVERFLOW = 255
# Header fields: key width in bits, prefix width in bits, prefix, number of keys.
_HEADER_FORMAT = "<HBQQ"


@dataclass(frozen=True)
class QuotientFilter:
    """Counts for a non-empty set of ``width``-bit keys.

    Attributes:
        limbs: The distinct permuted keys in ascending order. Quotients come from the first limb.
        prefix_bits: The number of leading bits shared by all keys. The shared prefix is stored only once.
    """

    width: int
    limbs: np.ndarray
    counts: np.ndarray
    prefix_bits: int = 0

    @classmethod
    def counting(cls, keys: np.ndarray, width: int) -> QuotientFilter:
        return cls(
            width,
            *_sum_counts_by_key(
                _permute_keys(keys, width),
                np.ones(keys.shape[1], np.int64),
                "quicksort",
            ),
        )

    @classmethod
    def merging(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters over the same key range by summing counts. The stable sort exploits their presorted runs."""
        limbs = np.hstack([qf.limbs for qf in filters])
        counts = np.hstack([qf.counts for qf in filters])
        return cls(
            filters[0].width,
            *_sum_counts_by_key(limbs, counts, "stable"),
            filters[0].prefix_bits,
        )

    @property
    def prefix(self) -> int:
        return int(self.limbs[0, 0]) >> min(self.width, 64) - self.prefix_bits

    def split(self, prefix_bits: int) -> Iterator[QuotientFilter]:
        """Yield one filter per distinct key prefix of length ``prefix_bits``."""
        starts = np.flatnonzero(
            _is_first_occurrence(
                self.limbs[:1] >> np.uint64(min(self.width, 64) - prefix_bits)
            )
        )
        for start, end in pairwise([*starts, len(self.counts)]):
            yield replace(
                self,
                limbs=self.limbs[:, start:end],
                counts=self.counts[start:end],
                prefix_bits=prefix_bits,
            )

    def items(self, min_count: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return the original keys that occur at least ``min_count`` times, and their counts."""
        is_frequent = self.counts >= min_count
        return (
            _unpermute_keys(self.limbs[:, is_frequent], self.width),
            self.counts[is_frequent],
        )

    def to_bytes(self) -> bytes:
        quotient_bits, remainder_bits = _bit_layout(
            self.width, self.prefix_bits, len(self.counts)
        )
        quotients = self.limbs[0] >> np.uint64(remainder_bits[0]) & _mask(quotient_bits)
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        return b"".join(
            [
                struct.pack(
                    _HEADER_FORMAT,
                    self.width,
                    self.prefix_bits,
                    self.prefix,
                    len(self.counts),
                ),
                np.packbits(occupied),
                np.packbits(np.append(quotients[1:] != quotients[:-1], True)),
                np.minimum(self.counts, _COUNT_OVERFLOW).astype(np.uint8),
                *(
                    encode_byte_planes(limb & _mask(bits), bits)
                    for limb, bits in zip(self.limbs, remainder_bits)
                ),
                self.counts[self.counts >= _COUNT_OVERFLOW].astype("<i8"),
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        width, prefix_bits, prefix, size = struct.unpack_from(_HEADER_FORMAT, data)
        quotient_bits, remainder_bits = _bit_layout(width, prefix_bits, size)
        lengths = [
            _bits_to_bytes(1 << quotient_bits),
            _bits_to_bytes(size),
            size,
            *(size * _bits_to_bytes(bits) for bits in remainder_bits),
        ]
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        occupied, run_ends, inline_counts, *remainders, overflow_counts = np.split(
            body, list(accumulate(lengths))
        )
        # The n-th run of remainders belongs to the n-th occupied quotient.
        run_lengths = np.diff(np.flatnonzero(np.unpackbits(run_ends)), prepend=-1)
        quotients = np.repeat(
            np.flatnonzero(np.unpackbits(occupied)), run_lengths
        ).view(np.uint64)
        limbs = np.array(
            [decode_byte_planes(remainder, size) for remainder in remainders]
        )
        limbs[0] |= (quotients | np.uint64(prefix << quotient_bits)) << np.uint64(
            remainder_bits[0]
        )
        counts = inline_counts.astype(np.int64)
        counts[inline_counts == _COUNT_OVERFLOW] = np.frombuffer(
            overflow_counts.tobytes(), "<i8"
        )
        return cls(width, limbs, counts, prefix_bits)


def pack_keys(fields: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Bit-pack unsigned fields, each ``bits`` wide, into composite keys and return their limbs."""
    limbs = np.zeros((-(-len(fields) * bits // 64), len(fields[0])), np.uint64)
    for i, field in enumerate(fields):
        limb, shift = divmod(i * bits, 64)
        limbs[limb] |= field << np.uint64(shift)
        if shift + bits > 64:
            limbs[limb + 1] |= field >> np.uint64(64 - shift)
    return limbs


def unpack_keys(limbs: np.ndarray, bits: int, num_fields: int) -> Iterator[np.ndarray]:
    for i in range(num_fields):
        limb, shift = divmod(i * bits, 64)
        field = limbs[limb] >> np.uint64(shift)
        if shift + bits > 64:
            field |= limbs[limb + 1] << np.uint64(64 - shift)
        yield field & _mask(bits)


def encode_byte_planes(values: np.ndarray, bits: int) -> bytes:
    """Encode values below ``2 ** bits`` in the fewest whole bytes, grouped by significance for better compression."""
    return (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : _bits_to_bytes(bits)]
        .T.tobytes()
    )


def decode_byte_planes(data: bytes | np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` values encoded by :func:`encode_byte_planes`. ``count`` must be at least 1."""
    values = np.zeros((count, 8), np.uint8)
    for i, plane in enumerate(np.frombuffer(data, np.uint8).reshape(-1, count)):
        values[:, i] = plane
    return values.view("<u8").ravel()


def _bit_layout(width: int, prefix_bits: int, size: int) -> tuple[int, list[int]]:
    """Return the quotient width, sized for one to two keys per quotient on average, and each limb's remainder width."""
    quotient_bits = size.bit_length() - 1
    first_width, *other_widths = (
        min(64, width - start) for start in range(0, width, 64)
    )
    return quotient_bits, [first_width - prefix_bits - quotient_bits, *other_widths]


def _permute_keys(keys: np.ndarray, width: int) -> np.ndarray:
    """Hash all limbs into the first. The other limbs are unchanged, so every step is invertible."""
    bits = min(width, 64)
    first = keys[0] ^ _hash_trailing_limbs(keys)
    for multiplier in _ODD_MULTIPLIERS:
        first = (first ^ first >> np.uint64(-(-bits // 2))) * np.uint64(
            multiplier
        ) & _mask(bits)
    return np.vstack([first, keys[1:]])


def _unpermute_keys(limbs: np.ndarray, width: int) -> np.ndarray:
    bits, first = min(width, 64), limbs[0]
    for multiplier in reversed(_ODD_MULTIPLIERS):
        first = first * np.uint64(pow(multiplier, -1, 1 << 64)) & _mask(bits)
        first ^= first >> np.uint64(-(-bits // 2))
    return np.vstack([first ^ _hash_trailing_limbs(limbs), limbs[1:]])


def _hash_trailing_limbs(limbs: np.ndarray) -> np.ndarray:
    hashes = np.zeros(limbs.shape[1], np.uint64)
    for limb in limbs[1:]:
        hashes = mix64(hashes + limb)
    return hashes


def _sum_counts_by_key(
    limbs: np.ndarray, counts: np.ndarray, sort_kind: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their total counts. Sorting on the first limb is almost always sufficient."""
    order = np.argsort(limbs[0], kind=sort_kind)
    sorted_limbs = limbs.take(order, axis=1)
    if len(limbs) > 1 and not np.array_equal(
        _is_first_occurrence(sorted_limbs), _is_first_occurrence(sorted_limbs[:1])
    ):
        order = np.lexsort(limbs[::-1])
        sorted_limbs = limbs.take(order, axis=1)
    starts = np.flatnonzero(_is_first_occurrence(sorted_limbs))
    return sorted_limbs.take(starts, axis=1), np.add.reduceat(counts[order], starts)


def _is_first_occurrence(limbs: np.ndarray) -> np.ndarray:
    return np.append(True, (limbs[:, 1:] != limbs[:, :-1]).any(axis=0))


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _bits_to_bytes(bits: int) -> int:
    return -(-bits // 8)
