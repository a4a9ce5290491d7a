"""Random walks over characters that turn edit distance into Hamming distance.

All texts share one table of random bits: at each step the walk notes the character it stands on and
then moves on or stays, as the bit for this step and character says. After an edit two walks fall
into step again after a few moves, so texts that differ by few edits give strings of notes that differ
in few places. A hash of a few sampled steps is then the same for similar windows with good chance.
"""

from __future__ import annotations

import numpy as np

STAY = 0  # a character class at which walks stop: the end of a text


class Walks:
    """``steps`` steps of the shared walk over character classes 0 to 255."""

    def __init__(self, steps: int, seed: int = 20240):
        rng = np.random.default_rng(seed)
        self.moves = rng.integers(0, 2, (steps, 256), np.uint8)
        self.moves[:, STAY] = 0
        self.weights = rng.integers(1, 2**63, steps, np.uint64) | np.uint64(1)

    def notes(self, classes: np.ndarray, at: np.ndarray, first: int, last: int) -> np.ndarray:
        """The characters noted in steps ``first`` to ``last`` from the positions ``at``.

        ``at`` is moved along, so that a later call can go on from there.
        """
        out = np.empty((last - first, len(at)), np.uint8)
        for row, step in enumerate(range(first, last)):
            np.take(classes, at, out=out[row])
            at += self.moves[step][out[row]]
        return out

    def key(self, notes: np.ndarray, first: int, sampled: np.ndarray,
            start: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of the ``sampled`` steps of each walk, added to that of earlier steps."""
        total = np.zeros(notes.shape[1], np.uint64) if start is None else start.copy()
        for step in sampled:
            total += notes[step - first].astype(np.uint64) * self.weights[step]
        return total

    def keys(self, classes: np.ndarray) -> np.ndarray:
        """``key`` over all steps for the walks from all positions, built from the last step to the first."""
        total, noted = np.zeros(len(classes), np.uint64), np.empty(len(classes), np.uint64)
        wide, at = classes.astype(np.uint64), classes.astype(np.intp)
        for moves, weight in zip(self.moves[::-1].astype(bool), self.weights[::-1], strict=True):
            np.copyto(total[:-1], total[1:].copy(), where=np.take(moves, at[:-1]))
            total += np.multiply(wide, weight, out=noted)
        return total


def mixed(key: np.ndarray) -> np.ndarray:
    """Keys with all bits well mixed."""
    key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return key ^ (key >> np.uint64(29))
