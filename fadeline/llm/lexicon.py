"""Vectorized token lookup in a fixed vocabulary."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEY_BYTES = 8
_MASKS = np.array([(1 << 8 * size) - 1 for size in range(_KEY_BYTES + 1)], np.uint64)


class Lexicon:
    """Distinct `words` in descending frequency order, indexed by a hash table built only once.

    `pc.index_in` rebuilds its table on every call, which costs as much as searching a batch. Here
    it is only a fallback for the few words whose slot collides with a more frequent word.
    """

    def __init__(self, words: pa.Array):
        self.words, (self._keys, _) = words, _keys(words)
        slot_bits = len(words).bit_length() + 2
        slots, first_indices = np.unique(
            self._keys >> (64 - slot_bits), return_index=True
        )
        self._shift = 64 - slot_bits
        self._slots = np.zeros(1 << slot_bits, np.int32)
        self._slots[slots] = first_indices
        self._displaced = np.setdiff1d(
            np.arange(len(words)), first_indices, assume_unique=True
        )

    def ranks(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's exact index in `words`, or -1 if absent. Tokens must not be null."""
        if not len(self.words) or not len(tokens):
            return np.full(len(tokens), -1, np.int64)
        keys, long_indices = _keys(tokens)
        ranks = self._slots.take(
            (keys >> self._shift).view(np.int64), mode="clip"
        ).astype(np.int64)
        is_match = self._keys.take(ranks, mode="clip") == keys
        long_indices = long_indices[is_match[long_indices]]
        is_match[long_indices] = pc.equal(
            tokens.take(long_indices), self.words.take(ranks[long_indices])
        )
        unmatched_indices = np.flatnonzero(~is_match)
        fallback_indices = pc.index_in(
            tokens.take(unmatched_indices), value_set=self.words.take(self._displaced)
        )
        ranks[unmatched_indices] = np.append(self._displaced, -1)[
            fallback_indices.fill_null(-1).to_numpy()
        ]
        return ranks


def compute_fast_hashes(words: pa.Array) -> np.ndarray:
    """Return a 32-bit hash of each word's leading and trailing bytes."""
    return (_keys(words)[0] >> 32).view(np.int64)


def _keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash key and the indices of long words, the only ones that can collide."""
    _, offsets, data = (words := words.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(words) + 1, 8 * words.offset)
    padded = b"".join([data or b"", bytes(_KEY_BYTES)])
    byte_windows = np.ndarray(len(padded) - _KEY_BYTES + 1, "<u8", padded, strides=(1,))
    lengths = np.diff(offsets)
    masks = _MASKS.take(lengths, mode="clip")
    long_indices = np.flatnonzero(lengths >= _KEY_BYTES)
    keys = byte_windows[offsets[:-1]]
    keys &= masks
    # A sentinel bit marks the end of a short word, and the highest bit flags a long word.
    keys |= masks + 1
    keys[long_indices] = (
        keys[long_indices] * _HASH_MULTIPLIER
        + byte_windows[offsets[long_indices + 1] - _KEY_BYTES]
    ) | (1 << 63)
    keys *= _HASH_MULTIPLIER
    return keys, long_indices
