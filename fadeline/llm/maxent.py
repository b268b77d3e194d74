"""A maximum-entropy next-token model with feature hashing and a hierarchical softmax.

Tokens are grouped into classes of roughly equal frequency, and large classes are split recursively.
A token's probability is the product of one small softmax per class on its path through the tree.
The logits of each softmax are the children's log frequencies plus one weight row per history
feature, looked up by hashing the feature with the class. See Goodman, "Classes for Fast Maximum
Entropy Training", and Mikolov et al., "Strategies for Training Large Scale Neural Network
Language Models".
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fadeline.llm.batches import offsets, concat_ranges, sum_segments

# Lookback distances for each feature: a bigram, a trigram and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))
CONTEXT_LENGTH = max(map(max, FEATURES))
BRANCHING_FACTOR = 8

_BRANCH_BITS = BRANCHING_FACTOR.bit_length() - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKENS_PER_BATCH = 1 << 13
_SOFTMAXES_PER_BATCH = 3000
_UPDATES_PER_BATCH = 1 << 11
_PAGE_BYTES = 2 << 20
_ONE_HOT = np.eye(BRANCHING_FACTOR, dtype=np.float32)
_LEARNING_RATE = 0.35
_PRIOR_STEPS = 8
_CROWDING = 1 / 16


@dataclass(frozen=True)
class Classes:
    """A tree of token classes in which every class has `BRANCHING_FACTOR` children.

    The path to token `t` is `choices[starts[t]:starts[t + 1]]`, with each step encoded as
    `class * BRANCHING_FACTOR + child`. `names` holds the class IDs used to look up weights.
    """

    starts: np.ndarray
    choices: np.ndarray
    log_shares: np.ndarray
    names: np.ndarray

    @classmethod
    def from_frequencies(cls, frequencies: np.ndarray) -> "Classes":
        """Build a Huffman tree from positive token frequencies."""
        n_tokens = len(frequencies)
        n_padding = (
            BRANCHING_FACTOR - 1
            if n_tokens == 1
            else -(n_tokens - 1) % (BRANCHING_FACTOR - 1)
        )
        leaves = frequencies.tolist() + [0.0] * n_padding
        heap = sorted((freq, node) for node, freq in enumerate(leaves))
        first_class = len(heap)
        parents = {}
        child_freqs = []
        while len(heap) > 1:
            node_freqs, nodes = zip(
                *(heapq.heappop(heap) for _ in range(BRANCHING_FACTOR))
            )
            parents.update(
                (node, (len(child_freqs), child)) for child, node in enumerate(nodes)
            )
            heapq.heappush(heap, (sum(node_freqs), first_class + len(child_freqs)))
            child_freqs.append(node_freqs)
        steps, starts = [], [0]
        for node in range(n_tokens):
            while node in parents:
                steps.append(parents[node])
                node = first_class + parents[node][0]
            starts.append(len(steps))
        classes, children = np.array(steps, np.int32).T
        paths = np.array(starts), classes * BRANCHING_FACTOR + children
        return cls(
            *paths, _to_log_probs(np.array(child_freqs)), np.arange(len(child_freqs))
        )

    @classmethod
    def within_groups(
        cls,
        groups: np.ndarray,
        positions: np.ndarray,
        depths: np.ndarray,
        child_freqs: np.ndarray,
    ) -> "Classes":
        """Build only the given tokens' paths in the trees from `build_balanced_tree_paths`."""
        levels = concat_ranges(0, depths)
        parents, children = np.divmod(
            np.repeat(positions, depths) // BRANCHING_FACTOR**levels, BRANCHING_FACTOR
        )
        class_ids = (parents << 5 | levels) << 32 | np.repeat(groups, depths)
        choices = np.arange(len(levels)) * BRANCHING_FACTOR + children
        return cls(offsets(depths), choices, _to_log_probs(child_freqs), class_ids)


def build_balanced_tree_paths(
    frequencies: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a balanced tree for each consecutive group of tokens, with one leaf per token.

    The base-`BRANCHING_FACTOR` digits of a token's position in its group select the child at each
    level. Returns each token's depth, and a row of child frequencies for every class on its path.
    """
    positions = concat_ranges(0, group_sizes)
    depths = np.repeat(
        np.searchsorted(BRANCHING_FACTOR ** np.arange(20), group_sizes), group_sizes
    )
    starts = offsets(depths)
    child_freqs = np.empty((starts[-1], BRANCHING_FACTOR), np.float32)
    for level in range(depths.max(initial=0)):
        classes = np.cumsum(positions % BRANCHING_FACTOR ** (level + 1) == 0) - 1
        bins = (
            classes * BRANCHING_FACTOR
            + positions // BRANCHING_FACTOR**level % BRANCHING_FACTOR
        )
        sums = np.bincount(
            bins, frequencies, (classes[-1] + 1) * BRANCHING_FACTOR
        ).reshape(-1, BRANCHING_FACTOR)
        active_tokens = np.flatnonzero(depths > level)
        child_freqs[starts[active_tokens] + level] = sums[classes[active_tokens]]
    return depths, child_freqs


@dataclass(frozen=True)
class TokenBatch:
    """Concatenated texts: each token's word ID and target ID, and each text's token count."""

    words: np.ndarray
    targets: np.ndarray
    sizes: np.ndarray

    def histories(self) -> np.ndarray:
        """Return each token's preceding word IDs plus 1, nearest first; 0 pads a text's start."""
        histories = np.empty((CONTEXT_LENGTH, len(self.words)), np.int64)
        starts = offsets(self.sizes)[:-1]
        for distance, word_ids in enumerate(histories, 1):
            np.add(self.words[:-distance], 1, out=word_ids[distance:])
            word_ids[concat_ranges(starts, np.minimum(self.sizes, distance))] = 0
        return histories

    def histories_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the `histories` of only the tokens at `positions`."""
        starts = offsets(self.sizes)
        history_positions = positions - np.arange(1, CONTEXT_LENGTH + 1)[:, None]
        in_text = (
            history_positions >= starts[np.searchsorted(starts, positions, "right") - 1]
        )
        return np.where(in_text, self.words.take(history_positions, mode="clip") + 1, 0)


@dataclass
class MaxEnt:
    """A class tree and hashed weights, indexed (child, row). Zero weights give the unigram model.

    Each row's weights are contiguous in memory, so one access fetches them all. Weights whose
    layout differs from that of `init_zero_weights` are copied.
    """

    classes: Classes
    weights: np.ndarray

    def __post_init__(self):
        self.weights = np.asfortranarray(self.weights, np.float32)

    def __setstate__(self, state: dict):
        """Restore the memory alignment of `init_zero_weights` when unpickling."""
        self.classes, self.weights = state["classes"], init_zero_weights(
            state["weights"].shape[1]
        )
        self.weights[:] = state["weights"]

    def log10_gains(self, tokens: TokenBatch) -> np.ndarray:
        """Return each text's gain: its log10 likelihood ratio against the unigram model."""
        return sum_segments(
            self.token_gains(tokens.targets, tokens.histories()), tokens.sizes
        )

    def token_gains(self, targets: np.ndarray, histories: np.ndarray) -> np.ndarray:
        """Return each target's log10 gain over the unigram model, given its history."""
        gains = [np.zeros(0)]
        for batch in _iter_feature_batches(targets, histories):
            softmaxes = _SoftmaxBatch(self, *batch)
            gain = np.empty(len(softmaxes.classes), np.float32)
            for chunk, logits in softmaxes.logits():
                width = logits.shape[1]
                target_logits = logits.take(
                    softmaxes.members[chunk] * width + np.arange(width), mode="clip"
                )
                gain[chunk] = target_logits - np.log(
                    np.exp(logits, out=logits).sum(axis=0)
                )
                gain[chunk] -= self.classes.log_shares.take(
                    softmaxes.choices[chunk], mode="clip"
                )
            gains.append(sum_segments(gain, softmaxes.depths))
        return np.concatenate(gains) / np.log(10)

    def learn(
        self, targets: np.ndarray, histories: np.ndarray, update_counts: np.ndarray
    ) -> None:
        """Take one gradient step per batch. `update_counts` tracks the updates to each weight row.

        A row's step size decays with the square root of its count. It is reduced further when one
        batch updates the row so often that the summed steps would overshoot.
        """
        # Viewing the weights as complex numbers updates two children with each addition.
        weight_pairs = list(self.weights.T.view(np.complex64).T)
        for batch in _iter_feature_batches(targets, histories):
            softmaxes = _SoftmaxBatch(self, *batch)
            step_sizes = _update_step_sizes(softmaxes.rows, update_counts)
            gradients = softmaxes.gradients()
            for rows, feature_steps in zip(softmaxes.rows, step_sizes):
                for start in range(0, len(rows), _UPDATES_PER_BATCH):
                    chunk = slice(start, start + _UPDATES_PER_BATCH)
                    deltas = (
                        feature_steps[chunk]
                        .repeat(BRANCHING_FACTOR)
                        .reshape(-1, BRANCHING_FACTOR)
                    )
                    deltas *= gradients[chunk]
                    for weights, delta in zip(
                        weight_pairs, deltas.view(np.complex64).T
                    ):
                        np.add.at(weights, rows[chunk], delta)


def init_zero_weights(n_rows: int) -> np.ndarray:
    """Allocate zeroed weights that `MaxEnt` can use and update in place.

    The array is aligned to a huge-page boundary so that no row spans two cache lines.
    """
    n_bytes = 4 * BRANCHING_FACTOR * n_rows
    buffer = np.zeros(n_bytes + _PAGE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _PAGE_BYTES
    return (
        buffer[start : start + n_bytes]
        .view(np.float32)
        .reshape(n_rows, BRANCHING_FACTOR)
        .T
    )


class _SoftmaxBatch:
    """All softmaxes on the tree paths of a batch of targets."""

    def __init__(self, model: MaxEnt, targets: np.ndarray, feature_hashes: np.ndarray):
        tree = model.classes
        n_rows = model.weights.shape[1]
        starts = tree.starts.take(targets)
        self.model = model
        self.depths = tree.starts.take(targets + 1) - starts
        target_indices = np.repeat(np.arange(len(targets)), self.depths)
        steps = (starts - offsets(self.depths)[:-1]).take(target_indices) + np.arange(
            len(target_indices)
        )
        self.choices = tree.choices.take(steps, mode="clip").astype(
            np.int64, copy=False
        )
        self.classes, self.members = self.choices >> _BRANCH_BITS, self.choices & (
            BRANCHING_FACTOR - 1
        )

        self.rows = np.empty((len(FEATURES), len(target_indices)), np.int64)
        class_hashes = (
            tree.names.take(self.classes, mode="clip").view(np.uint64)
            * _HASH_MULTIPLIER
        )
        for keys, feature in zip(
            self.rows.view(np.uint64), feature_hashes * _HASH_MULTIPLIER
        ):
            feature.take(target_indices, out=keys, mode="clip")
            keys += class_hashes
            keys >>= 65 - n_rows.bit_length()

    def logits(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (slice, logits) chunks that fit in the CPU cache, with one column per softmax."""
        weights = self.model.weights.T
        log_priors = self.model.classes.log_shares
        for start in range(0, len(self.classes), _SOFTMAXES_PER_BATCH):
            chunk = slice(start, start + _SOFTMAXES_PER_BATCH)
            sums = weights.take(self.rows[0, chunk], axis=0, mode="clip")
            for rows in self.rows[1:, chunk]:
                sums += weights.take(rows, axis=0, mode="clip")
            sums += log_priors.take(self.classes[chunk], axis=0, mode="clip")
            logits = np.ascontiguousarray(sums.T)
            logits -= logits.max(axis=0)
            yield chunk, logits

    def gradients(self) -> np.ndarray:
        """Return log-likelihood gradients with respect to the logits, indexed (softmax, child)."""
        gradients = np.empty((len(self.classes), BRANCHING_FACTOR), np.float32)
        for chunk, logits in self.logits():
            probs = np.exp(logits, out=logits)
            probs /= probs.sum(axis=0)
            chunk_grads = gradients[chunk]
            for column, child_probs in zip(chunk_grads.T, probs):
                column[:] = child_probs
            np.subtract(
                _ONE_HOT.take(self.members[chunk], axis=0, mode="clip"),
                chunk_grads,
                out=chunk_grads,
            )
        return gradients


def _update_step_sizes(rows: np.ndarray, update_counts: np.ndarray) -> np.ndarray:
    """Increment `update_counts` for a batch's `rows` and return the step size for each update."""
    previous_counts = update_counts.take(rows, mode="clip")
    np.add.at(update_counts, rows.ravel(), update_counts.dtype.type(1))
    step_sizes = np.empty(rows.shape, np.float32)
    for scale, feature_rows, counts_before in zip(step_sizes, rows, previous_counts):
        counts_after = update_counts.take(feature_rows, mode="clip")
        scale[:] = counts_after - counts_before
        scale *= _CROWDING * scale
        scale += (_PRIOR_STEPS + counts_after).astype(np.float32)
        np.divide(_LEARNING_RATE, np.sqrt(scale, out=scale), out=scale)
    return step_sizes


def _iter_feature_batches(
    targets: np.ndarray, histories: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of targets with their feature hashes."""
    for start in range(0, len(targets), _TOKENS_PER_BATCH):
        chunk = slice(start, start + _TOKENS_PER_BATCH)
        batch_histories = histories[:, chunk].astype(np.uint64)
        hashes = []
        for feature_id, distances in enumerate(FEATURES, 1):
            feature_hash = np.uint64(feature_id << 40)
            for distance in distances:
                feature_hash = (
                    feature_hash ^ batch_histories[distance - 1]
                ) * _HASH_MULTIPLIER
                feature_hash ^= feature_hash >> 29
            hashes.append(feature_hash)
        yield targets[chunk], np.array(hashes)


def _to_log_probs(frequencies: np.ndarray) -> np.ndarray:
    """Normalize frequencies indexed (class, child) into log probabilities within each class."""
    frequencies = np.ascontiguousarray(frequencies.T)
    with np.errstate(divide="ignore"):
        return np.ascontiguousarray(
            np.log(frequencies / frequencies.sum(axis=0)).T, np.float32
        )
