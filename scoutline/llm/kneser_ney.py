"""Modified Kneser-Ney discounts and look-ups in sorted key arrays."""

from __future__ import annotations

import numpy as np


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What to take from n-grams seen 0, 1, 2 and 3 or more times. The argument holds
    how many n-grams were seen 0, 1, 2, 3 and 4 times; where too few were seen to
    estimate a discount, half of the count is taken, 1.5 at most."""
    n = np.asarray(counts_of_counts, float)
    found = np.array([0.0, 0.5, 1.0, 1.5])
    if n[1] > 0 and n[2] > 0:
        y = n[1] / (n[1] + 2 * n[2])
        for k in (1, 2, 3):
            if n[k] > 0 and 0 < (d := k - (k + 1) * y * n[k + 1] / n[k]) < k:
                found[k] = d
    return found


def find(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``queries`` in the sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(queries), np.int64), np.zeros(len(queries), bool)
    at = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return at, keys[at] == queries


def lookup(keys: np.ndarray, values: np.ndarray, queries: np.ndarray, missing: float) -> np.ndarray:
    at, there = find(keys, queries)
    return np.where(there, values[at], missing) if len(keys) else np.full(len(queries), missing)
