"""Numbers for words: each distinct word is described once, many at a time."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np

# Distinct words that a table holds before it starts anew.
MAX_WORDS = 150_000
TEXT_WORDS = 200_000

# Word characters that are no letters, such as fractions and raised digits.
_NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha())
_SYMBOLS = re.compile(r"[^\w\n]+|_+")
_SYMBOLS_AND_NUMERALS = re.compile(rf"[^\w\n]+|[_{_NUMERALS}]+")


def plain_words(words: Iterable[str], digits: bool = True) -> list[str]:
    """The words in lower case, without symbols and, if so asked, without digits and other numerals."""
    joined = "\n".join(words).lower()
    return (_SYMBOLS if digits else _SYMBOLS_AND_NUMERALS).sub("", joined).split("\n")


def ngram_slots(
    words: list[str], sizes: tuple[int, ...], slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of the words' UTF-8 bytes, with a mark at either end of a word.

    Returns, for each size and byte, the slot of the n-gram that begins there and whether
    it ends within the word; and the byte at which each word begins.
    """
    codes = np.frombuffer("".join(f"<{word}>" for word in words).encode(), np.uint8).astype(np.uint64)
    starts = np.flatnonzero(codes == ord("<"))
    owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(codes)]))
    found = np.zeros((len(sizes), len(codes)), np.int64)
    whole = np.zeros(found.shape, bool)
    for row, size in enumerate(sizes):
        count = max(len(codes) - size + 1, 0)
        total = np.full(count, size, np.uint64)
        for i in range(size if count else 0):
            total = (total ^ codes[i : i + count]) * np.uint64(0x100000001B3)
        found[row, :count] = ((total ^ (total >> np.uint64(29))) % np.uint64(slots)).astype(np.int64)
        whole[row, :count] = owner[:count] == owner[size - 1 : size - 1 + count]
    return found, whole, starts


class WordTable:
    """Rows of numbers for words, filled as words come; row 0 is all zero."""

    def __init__(self, width: int, describe: Callable[[list[str]], np.ndarray]):
        self.width, self.describe = width, describe
        self._clear()

    def _clear(self) -> None:
        self.row_of: dict[str, int] = {}
        self.numbers = np.zeros((1, self.width), np.float32)

    def _add(self, words: list[str]) -> None:
        new = [word for word in set(words) if word not in self.row_of]
        if new:
            self.row_of.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
            self.numbers = np.concatenate([self.numbers, self.describe(new).astype(np.float32)])

    def rows(self, texts: list[str | None], overlap: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        """(place in the list, rows of the text's words) for texts with words.

        ``numbers`` holds the rows of a text until the next one is asked for.  A very long text comes in several
        parts, one after the other; each begins with the last ``overlap`` words of the one before.
        """
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate([*texts, None]):
            words = (text or "").split()
            waiting += [(i, words[max(at - overlap, 0) : at + TEXT_WORDS]) for at in range(0, len(words), TEXT_WORDS)]
            size += len(words)
            if waiting and (size >= TEXT_WORDS or i == len(texts)):
                if len(self.row_of) > MAX_WORDS:
                    self._clear()
                self._add([word for _, part in waiting for word in part])
                for at, part in waiting:
                    yield at, np.fromiter(map(self.row_of.__getitem__, part), np.int64, len(part))
                waiting, size = [], 0
