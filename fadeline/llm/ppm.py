"""Byte-level prediction by partial matching (PPM) with a static model.

An n-gram is a byte and its preceding bytes, packed into one integer with a leading 1 bit so that
n-grams of different lengths never collide. `ngram >> 8` is its context.
"""

import numpy as np
import pandas as pd

from fadeline.llm.batches import offsets

MAX_ORDER = 6

_EMPTY_CONTEXT = 1
_ALPHABET = 256
_LENGTH_MARKERS = 1 << 8 * np.arange(MAX_ORDER + 2)


def encode_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    """Encode each byte as an n-gram with up to `order` preceding bytes from the same text."""
    data = np.frombuffer(bytes(order) + b"".join(texts), np.uint8)
    ngrams = np.ones(len(data) - order, np.int64)
    for offset in range(order + 1):
        ngrams <<= 8
        ngrams |= data[offset : offset + len(ngrams)]
    sizes = np.array([len(text) for text in texts])
    starts = offsets(sizes)[:-1]
    for position, marker in enumerate(_LENGTH_MARKERS[1 : order + 1]):
        prefix_indices = starts[sizes > position] + position
        ngrams[prefix_indices] = ngrams[prefix_indices] & (marker - 1) | marker
    return ngrams


def _drop_oldest_byte(ngrams: np.ndarray) -> np.ndarray:
    """Drop the oldest byte of each n-gram."""
    marker = _LENGTH_MARKERS[np.searchsorted(_LENGTH_MARKERS, ngrams, "right") - 2]
    return ngrams & (marker - 1) | marker


class ContextTree:
    """PPM contexts of every order for one language, using escape method C and exclusion.

    In a context seen `n` times with `q` distinct next bytes, a byte seen `c` times has probability
    `c / (n + q)`. The remaining `q / (n + q)` is the probability of escaping to the next shorter
    context, where bytes already ruled out are excluded. The empty context backs off to a uniform
    distribution. See Moffat, "Implementing the PPM data compression scheme".
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        levels = []
        while len(ngrams):
            levels.append((ngrams, counts))
            has_context = ngrams >> 8 != _EMPTY_CONTEXT
            ngrams = _drop_oldest_byte(ngrams[has_context])
            counts = counts[has_context]
        all_ngrams, all_counts = map(np.concatenate, zip(*levels))
        ngrams, ngram_indices = np.unique(all_ngrams, return_inverse=True)
        counts = np.bincount(ngram_indices, all_counts)

        contexts, context_indices, n_distinct = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        escape_counts = np.where(n_distinct < _ALPHABET, n_distinct, 0)
        totals = np.bincount(context_indices, counts) + escape_counts
        probs = counts / totals[context_indices]

        # Exclusion renormalizes the shorter context after removing the excluded bytes' probability.
        has_context = ngrams >> 8 != _EMPTY_CONTEXT
        backoff_probs = np.full(len(ngrams), 1 / _ALPHABET)
        backoff_probs[has_context] = probs[
            np.searchsorted(ngrams, _drop_oldest_byte(ngrams[has_context]))
        ]
        remaining_mass = 1 - np.bincount(context_indices, backoff_probs)
        can_escape = escape_counts > 0

        self.grams = pd.Index(ngrams)
        self.bits = -np.log2(probs)
        self.contexts = pd.Index(contexts[can_escape])
        self.escape_bits = np.log2(
            (totals * remaining_mass)[can_escape] / escape_counts[can_escape]
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            ngram_indices = self.grams.get_indexer(ngrams)
            is_known = ngram_indices >= 0
            bits[pending[is_known]] += self.bits[ngram_indices[is_known]]
            pending = pending[~is_known]
            ngrams = ngrams[~is_known]

            context_indices = self.contexts.get_indexer(ngrams >> 8)
            bits[pending[context_indices >= 0]] += self.escape_bits[
                context_indices[context_indices >= 0]
            ]
            is_unigram = ngrams >> 8 == _EMPTY_CONTEXT
            bits[pending[is_unigram]] += np.log2(_ALPHABET)
            pending = pending[~is_unigram]
            ngrams = _drop_oldest_byte(ngrams[~is_unigram])
        return bits
