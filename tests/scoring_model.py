"""A plain-Python statement of the name score, used to check the Spark expressions."""

from collections import Counter

import numpy as np


def tokens(name: str) -> list[str]:
    if name == "":
        return [""]
    if name.rstrip(" ") == "":
        return []
    return name.lower().rstrip(" ").split(" ")


def score(left: str, right: str):
    a, b = tokens(left), tokens(right)
    if not a or not b:
        return None, False
    ca, cb = Counter(a), Counter(b)
    shared = sum(min(n, cb[t]) for t, n in ca.items())
    fa = np.float32(shared) / np.float32(len(a))
    fb = np.float32(shared) / np.float32(len(b))
    value = float(np.float32(fa + fb)) / 2.0
    return value, value > 0.2
