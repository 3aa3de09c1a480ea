"""Words, their hashes and hashes of runs of words, on numpy arrays.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return, which is what ``bytes.split()`` yields.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

from recordsync.workspace import ship_by_value

#: Odd, so that its powers can be inverted modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits, so that hashes can be ordered."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class Runs:
    """Hashes of any runs of consecutive items of one sequence.

    The hash of a run depends on its items alone, not on where it stands.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        n = len(hashes)
        powers = np.full(n + 1, BASE, np.uint64)
        powers[0] = 1
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * np.cumprod(powers)[:n], out=self._sums[1:])
        powers[1:] = INVERSE
        self._back = np.cumprod(powers)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self._sums[ends] - self._sums[starts]) * self._back[starts]
        return mixed(sums + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` items, by start."""
        count = max(len(self._sums) - size, 0)
        return mixed((self._sums[size:] - self._sums[:count]) * self._back[:count] + np.uint64(size))


ship_by_value(__name__)
