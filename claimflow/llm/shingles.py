"""Word shingles of whole texts as 64-bit hashes, computed for many texts at a time."""

from __future__ import annotations

import numpy as np

from claimflow.llm.edit_walk import mixed

WORDS = 5
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_rng = np.random.default_rng(91)
_BYTES = _rng.integers(1, 2**63, 256, np.uint64)
_PLACES = _rng.integers(1, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of a byte string whose last byte is white space."""
    inside = ~_SPACE[data]
    edge = np.diff(inside.astype(np.int8), prepend=np.int8(0))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    at = np.arange(len(data), dtype=np.int32)
    place = at - np.repeat(np.append(starts, len(data)),
                           np.diff(np.concatenate([[0], starts[1:], [len(data), len(data)]])))
    weight = mixed((place.astype(np.uint64) + np.uint64(1)) * _STEP)
    value = _BYTES[data] * weight
    value[~inside] = 0
    return mixed(np.add.reduceat(value, starts) + (ends - starts).astype(np.uint64)), starts


def shingle_sets(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted.

    Words are runs of characters other than space and tab to carriage return, with A-Z lower-cased.
    A text of fewer than ``words`` words has one shingle, the whole sequence; one without words
    has none.
    """
    parts = [t.encode("utf-8", "surrogatepass").translate(_LOWER) for t in texts]
    data = np.frombuffer(b" ".join([*parts, b""]) or b" ", np.uint8)
    hashes, starts = _word_hashes(data)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(p) + 1 for p in parts)]))
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs += hashes[k:k + len(runs)] * _PLACES[k]
    runs = mixed(runs)
    out = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if high - low >= words:
            out.append(np.unique(runs[low:high - words + 1]))
        else:
            short = hashes[low:high]
            out.append(mixed((short * _PLACES[:len(short)]).sum(keepdims=True, dtype=np.uint64)
                             + np.uint64(len(short))) if len(short) else short)
    return out
