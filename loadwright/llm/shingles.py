"""Hashed word shingles of texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LOWER = bytes(range(256)).lower()
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTES_AT_A_TIME = 1 << 22


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers, kept for the next text."""
    if len(_POWERS.get(base, ())) < count:
        out = np.full(max(count, 1 << 16), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.multiply.accumulate(out)
    return _POWERS[base][:count]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each range of ``data``."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)))])
    return scramble((sums[ends] - sums[starts]) * _powers(INVERSE, len(data))[starts])


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start in ``data``, which begins and ends with a space, and their hashes."""
    space = SPACES[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    return starts, range_hashes(data, starts, ends)


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words, A-Z lower-cased, split at
    ASCII white space. A text with fewer words is one shingle; one without words has none."""
    waiting: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass").translate(LOWER)
        waiting.append(raw)
        size += len(raw) + 1
        if size >= BYTES_AT_A_TIME:
            yield from _sets_of(waiting, words)
            waiting, size = [], 0
    yield from _sets_of(waiting, words)


def _sets_of(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    starts, hashes = _word_hashes(data)
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for place in range(words):
        runs = (runs + hashes[place : place + len(runs)]) * np.uint64(BASE)
    runs = scramble(runs)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            yield np.unique(runs[first : last - words + 1])
        else:
            short = np.uint64(0)
            for value in hashes[first:last]:
                short = np.array([short + value], np.uint64)[0] * np.uint64(BASE)
            yield scramble(np.array([short + np.uint64(last - first)], np.uint64)) if last > first else np.zeros(0, np.uint64)
