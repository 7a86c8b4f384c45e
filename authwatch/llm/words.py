"""Hashes of words and of runs of words, for many texts at once."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multiplier of the rolling hash, and the two of its final mix.
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
#: Distinct words a task remembers before it starts afresh.
MAX_REMEMBERED = 500_000


class WordHashes(dict):
    """64-bit hashes of words, which are runs of characters other than ASCII white space."""

    def __missing__(self, word: bytes) -> int:
        self[word] = got = xxhash.xxh64_intdigest(word)
        return got

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, end to end, and where each text's words start (one more entry at the end)."""
        if len(self) > MAX_REMEMBERED:
            self.clear()
        rows = [t.encode("utf-8", "surrogatepass").split() if t else [] for t in texts]
        starts = np.concatenate([[0], np.cumsum([len(r) for r in rows], dtype=np.int64)]).astype(np.int64)
        flat = np.fromiter((h for r in rows for h in map(self.__getitem__, r)), np.uint64, int(starts[-1]))
        return flat, starts


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    for shift, factor in zip((30, 27), MIX):
        values = (values ^ (values >> np.uint64(shift))) * factor
    return values ^ (values >> np.uint64(31))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive entries of ``words``."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    # Runs of one, two, four ... entries; the bits of length say which to join.
    size, power, run = 1, STEP, words
    done, total = 0, np.zeros(len(words) - length + 1, np.uint64)
    while True:
        if length & size:
            total = total * power + run[done : done + len(total)]
            done += size
        if 2 * size > length:
            return mix(total)
        run = run[: len(run) - size] * power + run[size:]
        size, power = 2 * size, np.uint64(int(power) ** 2 % 2**64)
