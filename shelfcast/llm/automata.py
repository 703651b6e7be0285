"""Probabilistic automata inferred from examples by merging compatible prefix-tree states."""

from __future__ import annotations

import math
from collections import Counter

#: Characters that one symbol stands for; every other character is its own.
CLASSES = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ")
_SYMBOLS = str.maketrans({char: chars[0] for chars in CLASSES for char in chars})
_SIZES = {chars[0]: len(chars) for chars in CLASSES}
#: Symbols of the alphabet, for smoothing: the classes and the other characters of credentials.
ALPHABET = len(CLASSES) + 6


class Automaton:
    """A deterministic automaton with a probability for each step and for ending.

    ``learn`` builds the prefix tree of the examples and merges states in the
    order in which they are met: two states are compatible when their
    frequencies of ending and of each next symbol differ by less than the
    Hoeffding bound at ``confidence``, and so do those of the states behind.
    """

    def __init__(self, examples: list[str], confidence: float = 0.01):
        self._seen, self._ended, self._next, self._taken = [0], [0], [{}], [Counter()]
        for example in examples:
            self._grow(example.translate(_SYMBOLS))
        self._slack = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_all()

    def _grow(self, symbols: str) -> None:
        state = 0
        self._seen[0] += 1
        for symbol in symbols:
            if symbol not in self._next[state]:
                self._next[state][symbol] = len(self._seen)
                self._seen.append(0)
                self._ended.append(0)
                self._next.append({})
                self._taken.append(Counter())
            self._taken[state][symbol] += 1
            state = self._next[state][symbol]
            self._seen[state] += 1
        self._ended[state] += 1

    def _compatible(self, one: int, other: int) -> bool:
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._seen[a], self._seen[b]
            bound = self._slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if bound >= 1:
                continue
            if abs(self._ended[a] / n - self._ended[b] / m) > bound:
                return False
            for symbol in self._next[a].keys() | self._next[b].keys():
                if abs(self._taken[a][symbol] / n - self._taken[b][symbol] / m) > bound:
                    return False
                if symbol in self._next[a] and symbol in self._next[b]:
                    pairs.append((self._next[a][symbol], self._next[b][symbol]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self._seen[a] += self._seen[b]
            self._ended[a] += self._ended[b]
            self._taken[a] += self._taken[b]
            for symbol, child in self._next[b].items():
                if symbol in self._next[a]:
                    pairs.append((self._next[a][symbol], child))
                else:
                    self._next[a][symbol] = child

    def _merge_all(self) -> None:
        kept, open_edges = [0], [(0, symbol) for symbol in sorted(self._next[0])]
        while open_edges:
            source, symbol = open_edges.pop(0)
            state = self._next[source][symbol]
            if state in kept:
                continue
            match = next((other for other in kept if self._compatible(other, state)), None)
            if match is None:
                kept.append(state)
                open_edges += [(state, after) for after in sorted(self._next[state])]
            else:
                self._next[source][symbol] = match
                self._fold(match, state)
                open_edges += [(other, after) for other in kept for after in sorted(self._next[other])
                               if self._next[other][after] not in kept and (other, after) not in open_edges]
        self.states = len(kept)

    def _cost(self, state: int, symbol: str) -> float:
        share = (self._taken[state][symbol] + 0.5) / (self._seen[state] + 0.5 * ALPHABET)
        return math.log2(_SIZES.get(symbol, 1)) - math.log2(share)

    def bits(self, text: str) -> float:
        """Bits that the automaton needs for ``text``: low for a text of the examples' format."""
        state, total = 0, 0.0
        for symbol in text.translate(_SYMBOLS):
            total += self._cost(state, symbol)
            state = self._next[state].get(symbol, state)
        return total
