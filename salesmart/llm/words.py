"""Hashes of words and word shingles, computed with numpy inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; unless told otherwise, A-Z count as a-z. Hashes are 64 bits wide.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark import TaskContext

_ODD = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Spark gives all its Python workers one seed, 0 unless the environment names another.
_SEEDED_APART = os.environ.get("PYTHONHASHSEED", "random") == "random"


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def word_hashes(data: bytes, fold: bool = True) -> np.ndarray:
    """One hash per word of UTF-8 `data`, in text order; without `fold`, case counts."""
    if _SEEDED_APART and TaskContext.get() is not None:
        raise RuntimeError("workers hash words differently; set PYTHONHASHSEED to a number")
    words = (data.lower() if fold else data).split()
    return mix(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different values, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` (64 at most) consecutive word hashes, in text order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * _ODD[i]
    return mix(total)


def shingle_set(data: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, no words give none."""
    hashes = word_hashes(data)
    return distinct(windows(hashes, min(size, len(hashes)) or size))[0]
