"""Word-level suffix automaton for finding sequences that occur more than once in its passages."""

from collections import Counter
from collections.abc import Iterable, Iterator

from fadeline.llm.spans import merge_spans


class SuffixAutomaton:
    """Recognises every word sequence in the given passages, using a linear number of states.

    The construction follows Blumer et al., "The smallest automaton recognizing the subwords of a
    text". Passages are separated by integer sentinels, which never equal a word, so matches cannot
    cross passage boundaries.
    """

    def __init__(self, passages: Iterable[bytes]):
        self.moves: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        last, duplicate_states = 0, []
        for sentinel, (passage, count) in enumerate(Counter(passages).items()):
            for word in (*passage.split(), sentinel):
                last = self._extend(last, word)
                if count > 1:
                    duplicate_states.append(last)
        # A state has multiple end positions if and only if it is the target of a suffix link.
        self.repeated = {*self.link, *duplicate_states, 0}

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """Yield the length of the longest match ending at each word that is indexed at least twice."""
        transitions = self.moves
        link = self.link
        length = self.length
        repeated = self.repeated
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield match_length if state in repeated else length[link[state]]

    def repeated_spans(self, passage: bytes, min_words: int) -> list[tuple[int, int]]:
        """Return the merged word spans of `passage` covered by repeats of at least `min_words`."""
        statistics = enumerate(self.matching_statistics(passage.split()), 1)
        return merge_spans(
            (stop - size, stop) for stop, size in statistics if size >= min_words
        )

    def _extend(self, last: int, word: bytes | int) -> int:
        transitions = self.moves
        link = self.link
        length = self.length
        new_state, state = len(transitions), last
        transitions.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        if state < 0:
            return new_state
        target = transitions[state][word]
        if length[target] == length[state] + 1:
            link[new_state] = target
            return new_state
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        link[new_state] = link[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        return new_state
