"""A word-level suffix automaton (Blumer et al., 1985) for computing the matching statistics of a text."""

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np

# Words are never empty, so a match cannot span this separator.
_SEPARATOR = b""


class SuffixAutomaton:
    """Recognises every contiguous word sequence within any one of the given passages. Built in linear time and space."""

    def __init__(self, passages: Iterable[Sequence[bytes]]):
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        last = 0
        for word in chain.from_iterable((*passage, _SEPARATOR) for passage in passages):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_links[state]
        self.moves = transitions
        self.links = suffix_links
        self.lengths = lengths

    def matching_statistics(self, words: Iterable[bytes]) -> np.ndarray:
        """Return the length of the longest match ending at each word."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        state, match_length, match_lengths = 0, 0, []
        for word in words:
            while (next_state := transitions[state].get(word)) is None and state:
                state = suffix_links[state]
                match_length = lengths[state]
            if next_state:
                state, match_length = next_state, match_length + 1
            match_lengths.append(match_length)
        return np.array(match_lengths, np.int32)
