"""A generalised suffix automaton over sequences of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Finds, while words stream by, the longest run that ends at each word and stands in any added sequence."""

    def __init__(self) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]

    def add(self, words: Iterable[int]) -> None:
        state = 0
        for word in words:
            state = self._extend(state, word)

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self._length.append(length)
        self._link.append(link)
        self._next.append(following)
        return len(self._next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly one word more than ``state``, made from the longer one if need be."""
        old = self._next[state][word]
        if self._length[old] == self._length[state] + 1:
            return old
        new = self._add(self._length[state] + 1, self._link[old], dict(self._next[old]))
        self._link[old] = new
        while state >= 0 and self._next[state].get(word) == old:
            self._next[state][word] = new
            state = self._link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self._next[last]:
            return self._split(last, word)
        new = self._add(self._length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new
            state = self._link[state]
        if state >= 0:
            self._link[new] = self._split(state, word)
        return new

    def match(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest match that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if word in self._next[state]:
                state, length = self._next[state][word], length + 1
            yield state, length


class ItemAutomaton(SuffixAutomaton):
    """Finds the passages of given items.

    A passage is ``n`` consecutive words of an item, or all words of a
    shorter item.
    """

    def __init__(self, items: Iterable[tuple[object, Sequence[int]]], n: int):
        super().__init__()
        items = list(items)
        for _, words in items:
            self.add(words)
        passages: dict[int, dict[int, set]] = {}
        for key, words in items:
            size = min(n, len(words))
            for i, (state, _) in enumerate(self.match(words)):
                if size and i + 1 >= size:
                    while self._length[self._link[state]] >= size:
                        state = self._link[state]
                    passages.setdefault(state, {}).setdefault(size, set()).add(key)
        #: For each state, the sizes and items of the passages that are suffixes of it.
        self._passages: list[list[tuple[int, set]]] = [[] for _ in self._next]
        for state in sorted(range(1, len(self._next)), key=self._length.__getitem__):
            self._passages[state] = [*self._passages[self._link[state]], *sorted(passages.get(state, {}).items())]

    def passages(self, words: Iterable[int]) -> Iterator[tuple[int, int, set]]:
        """``(first word, end, items)`` of each passage found among ``words``."""
        for i, (state, length) in enumerate(self.match(words)):
            for size, keys in self._passages[state]:
                if size <= length:
                    yield i + 1 - size, i + 1, keys
