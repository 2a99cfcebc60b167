"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

The order of the leftmost-smaller suffixes (the marks) decides that of all others. Both
scans of the array go bucket by bucket: all suffixes of a bucket that are known
place their predecessors at once.
"""

from __future__ import annotations

import numpy as np

#: Above so many different symbols, suffixes are placed in one sort, since every symbol costs a bucket.
MAX_BUCKETS = 1024


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes of `text` (non-negative whole numbers)."""
    if len(text) < 2:
        return np.arange(len(text))
    names, text = np.unique(text, return_inverse=True)
    return _order(text, len(names))


def _order(text: np.ndarray, symbols: int) -> np.ndarray:
    """Order of all suffixes of a text that holds each of the numbers below `symbols`."""
    if symbols == len(text):
        return np.argsort(text)
    s = np.append(text + 1, 0)  # ends with a symbol of its own
    smaller = _smaller_than_next(s)
    is_mark = np.append(False, smaller[1:] & ~smaller[:-1])
    marks = np.flatnonzero(is_mark)
    # name the blocks from each mark to the next by their order, and sort the text of these names
    place = _places(s, marks, np.diff(marks, append=len(s) - 1) + 1)
    used = np.bincount(place, minlength=len(marks)) > 0
    order = _order((np.cumsum(used) - 1)[place], np.count_nonzero(used))
    if symbols <= MAX_BUCKETS:
        return _induce(s, smaller, marks[order], symbols + 1)[1:]
    # the symbols up to the next mark and the rank of that mark place any suffix
    rank = np.empty(len(marks), np.int64)
    rank[order] = np.arange(len(marks))
    following = np.minimum(np.cumsum(is_mark), len(marks) - 1)
    start = np.arange(len(s))
    return np.argsort(_places(s, start, marks[following] - start + 1) * len(s) + rank[following])[1:]


def _places(s: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Where each block of `s` comes in their order; equal blocks have the same place.

    Blocks end at a mark. One that begins with all of another comes before it: there the
    other has a mark and it has none, so its suffix falls first and is the smaller one.
    """
    after = int(s.max()) + 1
    bits = after.bit_length()
    place, left, done = np.zeros(len(start), np.int64), np.arange(len(start)), 0
    while len(left):
        key = np.zeros(len(left), np.uint64)
        for k in range(done, done + 64 // bits):
            symbol = np.where(k < size[left], s[np.minimum(start[left] + k, len(s) - 1)], after)
            key = key << np.uint64(bits) | symbol.astype(np.uint64)
        order = np.lexsort((key, place[left])) if done else np.argsort(key)
        left, key = left[order], key[order]
        old = place[left]
        apart = np.append(True, old[1:] != old[:-1])
        new = apart | np.append(True, key[1:] != key[:-1])
        i = np.arange(len(left))
        place[left] = old + np.maximum.accumulate(i * new) - np.maximum.accumulate(i * apart)
        done += 64 // bits
        # blocks that share a place go on, unless all of them have ended
        longer = np.logical_or.reduceat(size[left] > done, np.flatnonzero(new))
        shared = np.diff(np.flatnonzero(new), append=len(left)) > 1
        left = left[(longer & shared)[np.cumsum(new) - 1]]
    return place


def _smaller_than_next(s: np.ndarray) -> np.ndarray:
    """For each suffix, whether it sorts before the one that starts a place later."""
    change = np.flatnonzero(s[1:] != s[:-1])
    after = change[np.minimum(np.searchsorted(change, np.arange(len(s) - 1)), len(change) - 1)]
    return np.append(s[after] < s[after + 1], True)


def _induce(s: np.ndarray, smaller: np.ndarray, marks: np.ndarray, symbols: int) -> np.ndarray:
    """Order of all suffixes, given the leftmost-smaller ones in order."""
    size = np.bincount(s, minlength=symbols)
    end = np.cumsum(size)
    start = end - size
    out = np.full(len(s), -1)
    of_mark = np.searchsorted(s[marks], np.arange(symbols + 1))

    def place(found: np.ndarray, tops: np.ndarray, step: int) -> None:
        """Append suffixes to their buckets, from the front (step 1) or the back (-1)."""
        symbol = s[found]
        by = np.argsort(symbol.astype(np.uint16), kind="stable")
        symbol = symbol[by]
        n = np.bincount(symbol, minlength=symbols)
        rank = np.arange(len(by)) - (np.cumsum(n) - n)[symbol]
        out[tops[symbol] + step * rank] = found[by]
        tops += step * n

    head = start.copy()
    for c in range(symbols):
        low = start[c]
        while low < head[c]:
            high = head[c]
            before = out[low:high] - 1
            before = before[before >= 0]
            place(before[~smaller[before]], head, 1)
            low = high
        before = marks[of_mark[c] : of_mark[c + 1]] - 1
        place(before[before >= 0], head, 1)
    tail = end - 1
    larger_end = head
    for c in range(symbols - 1, -1, -1):
        high = end[c] - 1
        while high > tail[c]:
            low = tail[c]
            before = out[low + 1 : high + 1][::-1] - 1
            before = before[before >= 0]
            place(before[smaller[before]], tail, -1)
            high = low
        before = out[start[c] : larger_end[c]][::-1] - 1
        before = before[before >= 0]
        place(before[smaller[before]], tail, -1)
    out[0] = len(s) - 1
    return out


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the length it shares with the one before it in `order`."""
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    i = np.arange(n)
    # where the preceding symbols are equal too, the length is one less than at the place before
    own = (before <= 0) | (i == 0)
    own[~own] = text[i[~own] - 1] != text[before[~own] - 1]
    length = np.zeros(n, np.int64)
    padded = np.concatenate([text, [-1], np.full(16, -2)])
    left = np.flatnonzero(own & (before >= 0))
    while len(left):
        a, b = (np.minimum(x[:, None] + length[left][:, None] + np.arange(16), n + 15) for x in (left, before[left]))
        same = np.logical_and.accumulate((padded[a] == padded[b]) & (a < n) & (b < n), axis=1).sum(axis=1)
        length[left] += same
        left = left[same == 16]
    return np.maximum(np.maximum.accumulate(np.where(own, length + i, 0)) - i, 0)
