"""Hashes of all words of many texts, worked out from one array of code points."""

from __future__ import annotations

import numpy as np


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly, so that sums and products of them hardly collide."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class HashedTexts:
    """Hashed words of several texts at once; ``fold`` lower-cases A to Z first."""

    def __init__(self, texts: list[str], fold: bool = False):
        # A line feed after each text keeps words and n-grams within it.
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        if fold:
            self.codes = self.codes + np.where(self.codes - np.uint32(65) < 26, np.uint32(32), np.uint32(0))
        self.starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        gap = (self.codes == 32) | (self.codes - np.uint32(9) < 5)
        edges = np.flatnonzero(np.diff(gap, prepend=True))
        self.begins, ends = edges[::2], edges[1::2]
        self.lengths = ends - self.begins
        self.word_starts = np.searchsorted(self.begins, self.starts)
        letters = np.flatnonzero(~gap)
        place = letters - np.repeat(self.begins, self.lengths)
        terms = mix((self.codes[letters].astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64))
        self.words = np.add.reduceat(terms, np.cumsum(self.lengths) - self.lengths) if len(self.begins) else terms

    def n_words(self) -> np.ndarray:
        return np.diff(self.word_starts)

    def per_text(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sums of ``values`` over each text's range."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[starts[1:]] - total[starts[:-1]]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each run of ``length`` words within a text: its first word's number, its text and its hash."""
        n = max(0, len(self.words) - length + 1)
        text = np.repeat(np.arange(len(self.starts) - 1), self.n_words())
        hashes = np.full(n, length, np.uint64)
        for i in range(length):
            hashes = mix(hashes + self.words[i:n + i])
        inside = np.flatnonzero(text[:n] == text[length - 1:]) if n else np.zeros(0, np.int64)
        return inside, text[inside], hashes[inside]

    def repeated_words(self, length: int) -> np.ndarray:
        """Per text, the words that lie in a run of ``length`` words that the text holds twice or more."""
        inside, text, runs = self.runs(length)
        runs = mix(runs + text.astype(np.uint64))
        order = np.argsort(runs)
        same = runs[order[1:]] == runs[order[:-1]]
        twice = np.zeros(len(runs), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        covered = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(covered, inside[twice], 1)
        np.add.at(covered, inside[twice] + length, -1)
        return self.per_text(np.cumsum(covered[:-1]) > 0, self.word_starts)
