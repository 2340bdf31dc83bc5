"""Suffix arrays by difference cover, with numpy."""

from __future__ import annotations

import numpy as np

#: Symbols of the longest text whose packed sort keys fit 63 bits.
LONGEST = 3_000_000


def _names(high: np.ndarray, low: np.ndarray, limit: int) -> np.ndarray:
    """Ranks from 1 of the pairs; equal pairs share a rank. ``low`` is below ``limit``."""
    return np.unique(high * limit + low, return_inverse=True)[1] + 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in sorted order.

    ``text`` holds integers from 1 to its length or to 257, whichever is more, and
    at most ``LONGEST`` of them. Suffixes at places 1 and 2 of every three are
    named by their first three symbols; names that repeat are told apart by the
    suffix array of the names. The others then sort by one symbol and the rank of
    the suffix after it, and are merged in.
    """
    n = len(text)
    if n > LONGEST:
        raise ValueError(f"text of {n} symbols; at most {LONGEST} fit")
    if n < 2:
        return np.arange(n)
    s = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    limit = int(s.max()) + 1
    # An added empty suffix parts the two halves of the names where n is 1 more than threes.
    ones, twos, rest = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.concatenate([ones, twos])
    names = _names(_names(s[sample], s[sample + 1], limit), s[sample + 2], limit)
    if names.max() < len(names):
        order = suffix_array(names)
        names = np.empty(len(order), np.int64)
        names[order] = np.arange(1, len(order) + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names
    size = len(sample) + 1

    by_rank = np.empty(len(sample), np.int64)
    by_rank[names - 1] = sample
    by_rank = by_rank[by_rank < n]
    rest = rest[np.argsort(s[rest] * size + rank[rest + 1], kind="stable")]
    # A suffix of the rest comes after all sampled ones with a smaller key.
    one, two = by_rank[by_rank % 3 == 1], by_rank[by_rank % 3 == 2]
    before = np.searchsorted(s[one] * size + rank[one + 1], s[rest] * size + rank[rest + 1])
    before += np.searchsorted((s[two] * limit + s[two + 1]) * size + rank[two + 2],
                              (s[rest] * limit + s[rest + 1]) * size + rank[rest + 2])
    places = before + np.arange(len(rest))
    merged = np.empty(n, np.int64)
    sampled = np.ones(n, bool)
    sampled[places] = False
    merged[places] = rest
    merged[sampled] = by_rank
    return merged
