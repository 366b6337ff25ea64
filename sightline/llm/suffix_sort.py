"""Suffix arrays of many short byte strings by two-stage sorting.

A suffix is smaller or larger than its successor (the suffix one byte on).
Only the smaller ones are sorted directly.  The larger ones are induced: going
through the buckets of first bytes in ascending order, each suffix puts its
predecessor, if that is a larger one, at the next place of the bucket of the
predecessor's first byte.  Whole buckets are handled at once.
"""

from __future__ import annotations

import numpy as np

# Ends each string; it never occurs in UTF-8 and sorts before every other byte once one is added to all.
SENTINEL = b"\xff"


def smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """For each position, whether its suffix is smaller than the next one; the last counts as smaller."""
    step = np.sign(np.diff(text.astype(np.int16), append=0))
    step[-1] = 1
    # In a run of equal bytes, the byte after the run decides.
    decides = np.where(step != 0, np.arange(len(text)), len(text))
    decides = np.minimum.accumulate(decides[::-1])[::-1]
    return step[decides] > 0


def sorted_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Positions where ``wanted`` is set, ordered by the first ``depth`` bytes of their suffixes.

    ``text`` consists of strings that each end with a 0, which occurs nowhere
    else.  Suffixes that agree in ``depth`` bytes come in any order.
    """
    direct = smaller_than_successor(text)
    # A larger suffix is induced from those after it, up to the next smaller one.
    position = np.arange(len(text))
    next_direct = np.minimum.accumulate(np.where(direct, position, len(text))[::-1])[::-1]
    change = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(change, position[wanted], 1)
    np.add.at(change, next_direct[wanted] + 1, -1)
    active = np.cumsum(change[:-1]) > 0
    padded = np.concatenate([text, np.zeros(depth, dtype=np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, depth)
    seeds = np.flatnonzero(active & direct)
    seeds = seeds[np.argsort(np.ascontiguousarray(windows[seeds]).view(f"S{depth}").ravel(), kind="stable")]
    bucket_of_seed = text[seeds]
    cuts = np.searchsorted(bucket_of_seed, np.arange(257))
    induced = active & ~direct
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        bucket, wave = [], np.concatenate(waiting[byte]) if waiting[byte] else seeds[:0]
        while len(wave):  # runs of this byte: one byte longer in each wave
            bucket.append(wave)
            before = wave - 1
            wave = before[(before >= 0) & induced[before] & (text[before] == byte)]
        bucket.append(seeds[cuts[byte]:cuts[byte + 1]])
        bucket = np.concatenate(bucket)
        order.append(bucket)
        before = bucket - 1
        before = before[(before >= 0) & induced[before] & (text[before] > byte)]
        if len(before):
            first = text[before]
            by_first = np.argsort(first, kind="stable")
            before, first = before[by_first], first[by_first]
            for part in np.split(before, np.flatnonzero(np.diff(first)) + 1):
                waiting[text[part[0]]].append(part)
    order = np.concatenate(order)
    return order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int, at_once: int = 1 << 16) -> np.ndarray:
    """Length of the common prefix, ``depth`` at most, of each suffix in ``order`` and the one before it."""
    padded = np.concatenate([text, np.zeros(depth, dtype=np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, depth)
    lengths = np.zeros(len(order), dtype=np.int64)
    for i in range(1, len(order), at_once):
        here = order[i:i + at_once]
        differs = windows[here] != windows[order[i - 1:i - 1 + len(here)]]
        lengths[i:i + len(here)] = np.where(differs.any(axis=1), differs.argmax(axis=1), depth)
    return lengths


def repeated_starts(strings: list[bytes], starts: np.ndarray, places: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string, which of its first ``starts`` positions begin a repeated substring of ``length`` bytes.

    A substring is repeated if it begins at two places; string i stands for
    ``places[i]`` places.
    """
    text = np.frombuffer(SENTINEL.join(strings) + SENTINEL, dtype=np.uint8) + np.uint8(1)
    begin = np.cumsum([0] + [len(s) + 1 for s in strings[:-1]])
    offsets = np.repeat(begin - np.cumsum(starts) + starts, starts) + np.arange(starts.sum())
    owner = np.zeros(len(text), dtype=np.int64)
    owner[offsets] = np.repeat(np.arange(len(strings)), starts)
    wanted = np.zeros(len(text), dtype=bool)
    wanted[offsets] = True
    order = sorted_suffixes(text, wanted, length)
    group = np.cumsum(common_prefixes(text, order, length) < length) - 1
    total = np.bincount(group, places[owner[order]])
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order] = total[group] > 1
    return [repeated[b:b + n] for b, n in zip(begin, starts)]
