"""Words of many texts at once, as hashes computed on their UTF-8 bytes."""

from __future__ import annotations

import functools

import numpy as np

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ALNUM = np.array([chr(i).isalnum() and i < 128 for i in range(256)])
_MARK = np.array([32 < i < 127 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32,
                  np.arange(256))
#: A random 64-bit number for each byte value, and one that A-Z share with a-z.
_EXACT = np.random.default_rng(2029).integers(1, 1 << 63, 256, np.uint64)
_VALUES = _EXACT[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=8)
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base & 0xFFFFFFFFFFFFFFFF, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(places: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Powers of the hash base modulo 2 to the 64, from two small tables."""
    high = int(places.max(initial=0)) >> 16
    high = _powers(pow(base, 1 << 16, 1 << 64), 1 << high.bit_length())
    return _powers(base, 1 << 16)[places & 0xFFFF] * high[places >> 16]


@functools.lru_cache(maxsize=4)
def _first_powers(count: int, base: int) -> np.ndarray:
    return powers(np.arange(count), base)


def first_powers(count: int, base: int = _BASE) -> np.ndarray:
    """The first powers of the hash base; those for usual sizes are kept."""
    if count > 1 << 22:
        return powers(np.arange(count), base)
    return _first_powers(1 << (count - 1).bit_length() if count else 1, base)[:count]


def prefix_sums(values: np.ndarray, first: int = 0) -> np.ndarray:
    """Sums of values times powers; ``first`` is the place of the first value."""
    sums = np.cumsum(values * first_powers(len(values)), dtype=np.uint64)
    return sums * np.uint64(pow(_BASE, first, 1 << 64)) if first else sums


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each place on."""
    sums = np.concatenate((np.zeros(1, np.uint64), prefix_sums(_EXACT[data])))
    return mix((sums[size:] - sums[:-size]) * first_powers(len(sums) - size, _INVERSE))


def range_sums(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range, the same wherever its values stand."""
    return (sums[ends] - sums[starts]) * powers(starts, _INVERSE)


def mix(numbers: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers; different ones stay different."""
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ (numbers >> np.uint64(29))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 exact: bool = False) -> np.ndarray:
    """A 64-bit hash of each range of bytes, the same wherever its bytes stand.  Unless
    ``exact``, A-Z count as a-z."""
    sums = np.concatenate((np.zeros(1, np.uint64), prefix_sums((_EXACT if exact else _VALUES)[data])))
    return mix(range_sums(sums, starts, ends) + (ends - starts).astype(np.uint64))


def word_ranges(data: np.ndarray, offsets: np.ndarray, cut_marks: bool = False
                ) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts begin and end.  A word is a run without ASCII
    white space; with ``cut_marks`` it also ends where an ASCII punctuation mark
    follows an ASCII letter or digit."""
    solid = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if cut_marks:
        edge[1:-1] |= _ALNUM[data[:-1]] & _MARK[data[1:]]
    before = np.concatenate(([False], solid[:-1])) & ~edge[:-1]
    after = np.concatenate((solid[1:], [False])) & ~edge[1:]
    return np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z count as a-z) of the texts whose bytes are ``data``,
    and where each text's words begin (and end)."""
    starts, ends = word_ranges(data, offsets)
    return range_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text its distinct hashes of ``size`` consecutive words, in order.  A
    text with fewer words has one for all of them, a text without words none."""
    words, starts = word_hashes(data, offsets)
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        runs = mix(runs + words[i:i + len(runs)] * np.uint64(2 * i + 3))
    found = []
    for lo, hi in zip(starts[:-1], starts[1:]):
        if hi - lo >= size:
            own = np.sort(runs[lo:hi - size + 1])
            found.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            whole = np.zeros(min(hi - lo, 1), np.uint64)
            for i in range(lo, hi):
                whole = mix(whole + words[i:i + 1] * np.uint64(5))
            found.append(whole)
    return found
