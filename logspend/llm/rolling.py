"""Hashes of every fixed-length substring of a byte string, and minima of sliding windows.

All functions work on whole NumPy arrays; none loops over bytes in Python. The
hashes depend on the bytes alone, so equal substrings hash alike in every task.
"""

from __future__ import annotations

import numpy as np

_WORD = 1 << 64
_BASE = 0xD6E8FEB86659FD93
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Windows handled at once; bounds the memory that a very long text takes.
SLAB = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(_BASE)
    return values ^ (values >> np.uint64(32))


# A fixed pseudo-random code for each byte value.
CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _MIX)


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``data[i:i + length]`` for every start i; empty if data is shorter.

    The hash of a long substring is put together from those of its halves, so
    the work grows with the logarithm of the length.
    """
    if len(data) < length:
        return np.empty(0, np.uint64)
    size, power = 1, CODES[data]
    done, total = 0, None
    while True:
        if length & size:
            if total is None:
                total = power
            else:
                keep = len(data) - done - size + 1
                total = total[:keep] * np.uint64(pow(_BASE, size, _WORD)) + power[done:done + keep]
            done += size
        if done == length:
            return mixed(total)
        keep = len(power) - size
        power = power[:keep] * np.uint64(pow(_BASE, size, _WORD)) + power[size:size + keep]
        size *= 2


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Position of the smallest value in each window; the rightmost one if several tie."""
    if len(values) < window:
        return np.empty(0, np.int32)
    best, at = values, np.arange(len(values), dtype=np.int32)
    size = 1
    while size < window:
        step = min(size, window - size)
        keep = len(best) - step
        right = best[step:] <= best[:keep]
        best = np.where(right, best[step:], best[:keep])
        at = np.where(right, at[step:], at[:keep])
        size += step
    return at


def minimizers(data: np.ndarray, gram: int, window: int):
    """The grams that are the smallest of some window of grams.

    Returns three arrays, in order of position: where each such gram starts,
    its hash, and the first window that chose it. The windows from there up to
    the next entry's first window chose it too. Every stretch of
    ``gram + window - 1`` bytes holds at least one of them, and equal stretches
    hold the same ones.
    """
    windows = len(data) - gram - window + 2
    places, hashes, firsts = [], [], []
    last = -1
    for start in range(0, max(windows, 0), SLAB):
        grams = substring_hashes(data[start:start + SLAB + gram + window - 2], gram)
        at = window_minima((grams >> np.uint64(32)).astype(np.uint32), window)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        place = at[first].astype(np.int64) + start
        if place[0] == last:
            first, place = first[1:], place[1:]
        if len(place):
            places.append(place)
            hashes.append(grams[place - start])
            firsts.append(first + start)
            last = place[-1]
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(places), np.concatenate(hashes), np.concatenate(firsts)
