"""Binary fuse filter: a static membership filter of about nine bits a key.

A key's three slots lie in neighbouring segments, and the fingerprints stored
there give the key's own fingerprint when combined by exclusive or.  A key that
was stored is always found; another is found with probability 1/256.
"""

from __future__ import annotations

import math

import numpy as np

MAX_SEEDS = 100


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys.astype(np.uint64) ^ np.uint64((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    mask = np.uint64(segment - 1)
    first = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _fingerprints(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of 64-bit ``keys`` (repeats count once), with its parameters in front."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = min(1 << int(math.log(n) / math.log(3.33) + 2.25), 1 << 18)
    wanted = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(wanted / segment) - 2)
    size = (segments + 2) * segment
    for seed in range(1, MAX_SEEDS):
        h = _mixed(keys, seed)
        slots = _slots(h, segment, segments)
        count = np.bincount(slots.ravel(), minlength=size)
        total = np.zeros(size, np.int64)
        for row in slots:
            np.add.at(total, row, np.arange(len(keys)))
        peeled = []
        while True:
            free = np.flatnonzero(count == 1)
            if not len(free):
                break
            owners, at = np.unique(total[free], return_index=True)
            peeled.append((owners, free[at]))
            for row in slots[:, owners]:
                np.subtract.at(count, row, 1)
                np.subtract.at(total, row, owners)
        if sum(len(owners) for owners, _ in peeled) == len(keys):
            break
    else:
        raise RuntimeError("no seed gives a filter for these keys")
    table, prints = np.zeros(size, np.uint8), _fingerprints(h)
    for owners, free in reversed(peeled):
        a, b, c = slots[:, owners]
        table[free] = prints[owners] ^ table[a] ^ table[b] ^ table[c]
    return np.array([seed, segment, segments], np.uint32).tobytes() + table.tobytes()


def contains(blob: bytes, keys: np.ndarray) -> np.ndarray:
    """For each of ``keys``, whether the filter may hold it; never False for a stored key."""
    seed, segment, segments = (int(x) for x in np.frombuffer(blob, np.uint32, 3))
    table = np.frombuffer(blob, np.uint8, offset=12)
    h = _mixed(keys, seed)
    a, b, c = _slots(h, segment, segments)
    return _fingerprints(h) == table[a] ^ table[b] ^ table[c]
