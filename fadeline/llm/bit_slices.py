"""Bit-sliced Hamming comparison of one 64-bit fingerprint with 64 others per machine operation.

Fingerprints are transposed into blocks of 64 lanes: bit plane `b` of a block is one word that
holds bit `b` of each lane. Distance counters are also bit-sliced, with one word per binary digit.
"""

from collections.abc import Iterator

import numpy as np

from fadeline.llm.batches import concat_ranges, slice_by_size

BITS = LANES = 64

_ALL_ONES = ~np.uint64(0)
_PLANES_PER_CHECK = 8
_COMPARISONS_PER_BATCH = 1 << 15


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs i < j < `stops[i]` with fingerprints within Hamming distance `radius`."""
    fingerprints = fingerprints.view(np.uint64)
    planes = _to_bit_planes(fingerprints)
    probes = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    first_block = (probes + 1) // LANES
    n_blocks = (stops[probes] - 1) // LANES - first_block + 1
    for chunk in slice_by_size(n_blocks, _COMPARISONS_PER_BATCH):
        probe = np.repeat(probes[chunk], n_blocks[chunk])
        block = concat_ranges(first_block[chunk], n_blocks[chunk])
        masks = _lane_mask_from(probe + 1 - block * LANES) & ~_lane_mask_from(
            stops[probe] - block * LANES
        )
        indices, match_masks = _compare(
            planes, fingerprints[probe], block, masks, radius
        )
        row, lane = np.nonzero(unpack_bits(match_masks))
        yield probe[indices[row]], block[indices[row]] * LANES + lane


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into words indexed by (bit, block)."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    packed = np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    mask = _ALL_ONES << np.clip(lane, 0, LANES - 1).astype(np.uint64)
    return np.where(lane < LANES, mask, np.uint64(0))


def _compare(
    planes, probes, blocks, masks, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block; return the indices and lane masks of the matches.

    The counters are initialised so that they overflow after `radius + 1` differing bits.
    """
    n_digits = max(1, radius.bit_length())
    initial = (1 << n_digits) - 1 - radius
    counters = [
        np.full_like(probes, _ALL_ONES if initial >> digit & 1 else 0)
        for digit in range(n_digits)
    ]
    indices = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[b][blocks] ^ -(probes >> b & 1) for b in (bit, bit + 1)
        )
        # Add both planes to the lowest digit with a carry-save adder, then propagate the carry.
        parity = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (parity & counters[0])
        counters[0] ^= parity
        for digit in range(1, n_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        masks = masks & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(masks)
            indices, probes, blocks, masks = (
                indices[active],
                probes[active],
                blocks[active],
                masks[active],
            )
            counters = [counter[active] for counter in counters]
            if not len(active):
                break
    return indices, masks
