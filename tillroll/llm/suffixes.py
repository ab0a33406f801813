"""Suffix arrays by two-stage sorting, and the repeated substrings that they show."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import as_strided

#: Stands after each text; UTF-8 has no such byte.
END = 0xFF


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes of a byte array, sorted by at least their first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted directly. The others follow from a scan of
    the buckets of first bytes in order: when a suffix is met, the one a byte longer, if it is larger,
    takes the next place in its bucket."""
    n = len(text)
    # A suffix compares with its successor as the next byte that differs does.
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[change + 1] > text[change], False)
    smaller = rises[np.searchsorted(change, np.arange(n))]
    starts = np.flatnonzero(smaller)
    padded = np.concatenate([text, np.zeros(depth, "u1")])
    heads = as_strided(padded[:depth].view(f"S{depth}"), (n,), (1,))[starts]
    starts = starts[np.argsort(heads, kind="stable")]
    direct = np.split(starts, np.searchsorted(text[starts], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    order = []

    def induce(met: np.ndarray, letter: int) -> np.ndarray:
        """Place the larger suffixes a byte longer; return those that belong in this same bucket."""
        longer = met[met > 0] - 1
        first = text[longer]
        above = first > letter
        rest, keys = longer[above], first[above]
        by_key = np.argsort(keys, kind="stable")
        rest, keys = rest[by_key], keys[by_key]
        cuts = np.flatnonzero(np.diff(keys)) + 1
        if len(rest):
            for part in np.split(rest, cuts):
                induced[text[part[0]]].append(part)
        return longer[first == letter]

    for letter in range(256):
        met = np.concatenate(induced[letter]) if induced[letter] else np.empty(0, "i8")
        while len(met):
            order.append(met)
            met = induce(met, letter)
        order.append(direct[letter])
        induce(direct[letter], letter)
    return np.concatenate(order)


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """Where a string of ``length`` bytes starts that also starts earlier, in the texts laid end to end.

    Positions count one byte between texts; no string runs over an end."""
    text = np.frombuffer(b"".join(t + b"\xff" for t in texts), "u1")
    found = np.zeros(len(text), bool)
    ends = np.flatnonzero(text == END)
    order = suffix_array(text, length)
    order = order[ends[np.searchsorted(ends, order)] - order >= length]
    if len(order) < 2:
        return found
    # Neighbours whose common prefix has the full length hold the same string.
    alike = np.arange(len(order) - 1)
    step = min(8, length)
    words = as_strided(text[:step].view(f"V{step}"), (len(text) - step + 1,), (1,))
    if step == 8:
        words = as_strided(text[:8].view("u8"), (len(text) - 7,), (1,))
    for at in [*range(0, length - step, step), length - step]:
        alike = alike[words[order[alike] + at] == words[order[alike + 1] + at]]
    same = np.zeros(len(order), bool)
    same[alike + 1] = True
    groups = np.flatnonzero(~same)
    first = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    found[order[order != first]] = True
    return found
