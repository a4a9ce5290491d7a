"""Byte-pair encoding by a table of last tokens, one entry for each prefix of a word.

The encoding of every prefix of a word ends in exactly one token. An Aho-Corasick automaton
over the vocabulary names the tokens that end at a position; the one to keep is the one that
stays apart from the last token of the prefix before it (``BpeRules.compatible``). The table
then gives the ids of the word by walking back from its end, and the number of tokens of every
prefix as one more than that of the prefix before its last token.
"""

from __future__ import annotations

from collections.abc import Callable
from math import inf

import ahocorasick

# Distinct words and token pairs remembered by one task before it starts afresh.
REMEMBERED = 400_000


class BpeRules:
    """A vocabulary with its merge order.

    ``rank(left, right)`` is the priority of merging two neighbours (lowest first), or None
    when they never merge.
    """

    def __init__(self, tokens: dict[str, int], rank: Callable[[str, str], int | None]):
        self.ids = tokens
        self.rank = rank
        self._automaton = ahocorasick.Automaton()
        for token in tokens:
            self._automaton.add_word(token, (token, len(token)))
        self._automaton.make_automaton()
        self._apart: dict[tuple[str, str], bool] = {}
        self._edges: dict[tuple[str, int], list[tuple[str, float]] | None] = {}

    def merge(self, text: str, parts_left: int = 1) -> list[str]:
        """The tokens of a short text by merging neighbours one pair at a time."""
        parts = list(text)
        while len(parts) > parts_left:
            ranked = [(r, i) for i in range(len(parts) - 1)
                      if (r := self.rank(parts[i], parts[i + 1])) is not None]
            if not ranked:
                break
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: str, side: int) -> list[tuple[str, float]] | None:
        """The parts that stand at one edge of ``token`` while it is being merged.

        From its outermost character to the token itself, each with the rank of the merge that
        absorbs it (infinite for the whole token). ``side`` is 0 for the left edge and -1 for
        the right one. None when ``token`` is not what merging its text gives, or when a later
        merge in it has a lower rank than an earlier one.
        """
        known = self._edges.get((token, side), ())
        if known != ():
            return known
        edge: list[tuple[str, float]] | None = [(token, inf)]
        if len(token) > 1:
            halves = self.merge(token, 2)
            rank = self.rank(*halves) if len(halves) == 2 else None
            below = [self._edge(h, side) for h in halves] if rank is not None else [None]
            highest = max((e[-2][1] for e in below if e and len(e) > 1), default=-inf)
            if None in below or highest > rank:
                edge = None
            else:
                edge = [*below[side][:-1], (halves[side], rank), (token, inf)]
        self._edges[token, side] = edge
        return edge

    def compatible(self, left: str, right: str) -> bool:
        """True when merging ``left + right`` leaves exactly these two tokens.

        With an empty ``left``: when merging ``right`` gives that one token.
        """
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) >= REMEMBERED:
                self._apart.clear()
            known = self._apart[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        if not left:
            return self.merge(right) == [right]
        a, b = self._edge(left, -1), self._edge(right, 0)
        if a is None or b is None:
            return self.merge(left + right) == [left, right]
        i = j = 0
        while True:
            (x, x_next), (y, y_next) = a[i], b[j]
            across = self.rank(x, y)
            # Of equal ranks the leftmost pair merges first.
            if across is not None and across < x_next and across <= y_next:
                return False
            if x_next == y_next == inf:
                return True
            if x_next <= y_next:
                i += 1
            else:
                j += 1

    def last_tokens(self, word: str) -> list[str]:
        """For each prefix length of ``word`` (0 to its end), the last token of that prefix.

        A character outside the vocabulary is a token of its own.
        """
        last = [""] * (len(word) + 1)
        apart = self._apart
        for end, (token, size) in self._automaton.iter(word):
            end += 1
            if not last[end]:
                # Empty before the first token and after a character outside the vocabulary.
                pair = (last[end - size], token)
                if apart[pair] if pair in apart else self.compatible(*pair):
                    last[end] = token
        for i in range(1, len(last)):
            if not last[i]:
                last[i] = word[i - 1]
        return last

    def tokens(self, word: str) -> list[str]:
        """The tokens of ``word``, recovered from its end backwards."""
        last, out, at = self.last_tokens(word), [], len(word)
        while at:
            out.append(last[at])
            at -= len(last[at])
        out.reverse()
        return out

    def prefix_counts(self, word: str) -> list[int]:
        """The number of tokens of every prefix of ``word``, from the empty one on."""
        counts = [0]
        for at, token in enumerate(self.last_tokens(word)[1:], 1):
            counts.append(counts[at - len(token)] + 1)
        return counts
