"""Word shingles as 64-bit hashes, computed per document with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words whose hashes one task remembers.
MEMORY = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ values >> _SHIFT) * _MULTIPLIER
    return values ^ values >> _SHIFT


class Shingler:
    """Distinct word shingles of texts.

    Words are maximal runs of characters other than ASCII white space, with A-Z
    in lower case. A text with fewer words than ``width`` has one shingle, the
    whole sequence; a text without words, or a null one, has none.
    """

    def __init__(self, width: int):
        self.width = width
        self.seen: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        if len(self.seen) > MEMORY:
            self.seen.clear()
        seen = self.seen
        for word in set(words).difference(seen):
            seen[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(seen.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        out = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            out = mixed(out * _MIX + hashes[k:k + len(out)])
        return np.unique(out)
