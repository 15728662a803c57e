"""Grouping the spelling variants of a corpus' words by a bit-sliced index.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
The index has a bitset over its words for each position and letter.  A search reads a word
letter by letter and keeps, for all words of the index at once, a bit for "equal so far" and
one each for "one letter replaced", "one added" and "one missing"; after an added or a
missing letter, the bitsets of the next or the previous position are read.  One operation
serves 64 words.

Near words agree on one of their halves, so only words that share a half meet in an index.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.links import deal_blocks, whole_groups
from marquee.llm.tables import saved, sized_join

MIN_LETTERS = 5
MIN_COUNT = 3
# A word's form is at least so many times as frequent.
FORM_RATIO = 2
# Words of a group that meet in one index: a larger group is split into blocks, each two of
# which meet once.  Small groups share an index, up to so many letters.
BLOCK_WORDS = 2048
INDEX_LETTERS = 32_768
# A text's share that is cut into words at a time, and distinct words kept between two results.
STRETCH_BYTES = 4_000_000
MAX_WORDS = 400_000

# Letters are A-Z, a-z and U+00C0 to U+00FF; A-Z become a-z, and all else parts words.
LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256)
)


def words_of(text: str) -> Iterator[list[bytes]]:
    """The words of a text in Latin-1, in one or more lists."""
    letters = text.encode("latin-1", "replace").translate(LETTERS)
    at = 0
    while at < len(letters):
        end = letters.find(b" ", at + STRETCH_BYTES)
        end = len(letters) if end < 0 else end
        yield letters[at:end].split()
        at = end


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): words of all texts with at least ``min_letters`` letters and ``min_count`` uses."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def result() -> pa.RecordBatch:
            kept = [(word.decode("latin-1"), n) for word, n in found.items() if len(word) >= min_letters]
            columns = zip(*kept, strict=True) if kept else ([], [])
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64()), strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                for words in words_of(text.as_py() or ""):
                    found.update(words)
                if len(found) > MAX_WORDS:
                    yield result()
                    found.clear()
        yield result()

    counts = docs.select("text").mapInArrow(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def with_halves(words: DataFrame) -> DataFrame:
    """(word, half, shorter, ends): two near words share a half in one place at least.

    Let ``shorter`` be the length of the shorter of two near words.  Either both begin with the same
    ``shorter // 2`` letters, or else all letters behind these, counted from the end, are the same.
    """

    def halves(shorter):
        start = F.floor(shorter / 2).cast("int")
        sides = ((False, F.substring("word", F.lit(1), start)), (True, F.right("word", shorter - start)))
        return [
            F.struct(
                F.concat_ws(" ", shorter, F.lit(ends), part).alias("half"),
                shorter.alias("shorter"),
                F.lit(ends).alias("ends"),
            )
            for ends, part in sides
        ]

    size = F.length("word")
    return words.select("word", F.explode(F.array(*halves(size), *halves(size - 1))).alias("h")).select(
        "word", "h.*"
    )


def packed(bits: np.ndarray) -> np.ndarray:
    """Booleans as bitsets of 64-bit numbers, along the last axis."""
    found = np.packbits(bits, axis=-1, bitorder="little")
    gap = np.zeros((*found.shape[:-1], -found.shape[-1] % 8), np.uint8)
    return np.concatenate([found, gap], axis=-1).view("<u8")


class PositionIndex:
    """Bitsets over words, one for each position and letter.

    Only words of the same ``group`` (numbered from 0) meet.
    """

    def __init__(self, words: list[str], group: np.ndarray):
        self.group = group
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        longest = int(self.lengths.max())
        row = np.repeat(np.arange(len(words)), self.lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        alphabet, code = np.unique(np.frombuffer("".join(words).encode("latin-1"), np.uint8), return_inverse=True)
        self.codes = np.zeros((len(words), longest), np.int64)
        self.codes[row, place] = code
        # Positions count from 1; nothing stands at 0 and behind the longest word.
        self.has = np.zeros((longest + 2, len(alphabet), -(-len(words) // 64)), "<u8")
        bit = np.uint64(1) << (row % 64).astype(np.uint64)
        np.bitwise_or.at(self.has, (place + 1, code, row // 64), bit)
        self.in_group = packed(group == np.arange(group.max() + 1)[:, None])
        self.of_length = packed(self.lengths == np.arange(longest + 2)[:, None])

    def near(self, rows: np.ndarray, shorter: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (searched word, indexed word) that differ by exactly one letter.

        ``rows`` are the words to search, all of one length.  The shorter word of a pair has
        ``shorter`` letters.  Where ``ends`` is true, pairs that begin with the same half are left out.
        """
        length = int(self.lengths[rows[0]])
        same = self.in_group[self.group[rows]]
        replaced, added, missing, begun = (np.zeros_like(same) for _ in range(4))
        for at in range(1, length + 1):
            code = self.codes[rows, at - 1]
            here = self.has[at, code]
            if length == shorter:
                replaced = (replaced & here) | (same & ~here)
                added = (added | same) & self.has[at + 1, code]
            else:
                missing = (missing & self.has[at - 1, code]) | same
            same = same & here
            if at == shorter // 2:
                begun = np.where(ends[:, None], same, begun)
        if length == shorter:
            found = (replaced & self.of_length[length]) | ((added | same) & self.of_length[length + 1])
        else:
            found = missing & self.of_length[length - 1]
        bits = np.unpackbits((found & ~begun).view(np.uint8), axis=1, bitorder="little")
        searched, indexed = np.nonzero(bits)
        return rows[searched], indexed


def near_pairs(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``frame`` of near words that share a half, each pair both ways."""
    index = PositionIndex(frame["word"].tolist(), frame.groupby(["task_key", "half"]).ngroup().to_numpy())
    shorter, ends, block, same = (frame[c].to_numpy() for c in ("shorter", "ends", "block", "same"))
    lefts, rights = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for length, short in {*zip(index.lengths.tolist(), shorter.tolist(), strict=True)}:
        rows = np.flatnonzero((index.lengths == length) & (shorter == short))
        left, right = index.near(rows, short, ends[rows])
        lefts.append(left)
        rights.append(right)
    left, right = np.concatenate(lefts), np.concatenate(rights)
    meet = same[left] | (block[left] != block[right])
    return left[meet], right[meet]


def small_frames(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The frame in parts of whole groups, each with few letters or of one group."""
    starts = np.flatnonzero(np.diff(frame["task_key"].to_numpy(), prepend=np.nan))
    longest = np.maximum.reduceat(frame["word"].str.len().to_numpy(), starts)
    first, width = 0, 0
    for start, end, letters in zip(starts, [*starts[1:], len(frame)], longest, strict=True):
        width = max(width, letters)
        if start > first and (end - first) * width > INDEX_LETTERS:
            yield frame.iloc[first:start].reset_index(drop=True)
            first, width = start, letters
    yield frame.iloc[first:].reset_index(drop=True)


def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word and index: its number of near words and the most frequent one of them."""
    for whole in whole_groups(frames):
        for frame in small_frames(whole):
            left, right = near_pairs(frame)
            near = pd.DataFrame({"word": frame["word"].to_numpy()[left]})
            near["near_n"], near["near"] = frame["n"].to_numpy()[right], frame["word"].to_numpy()[right]
            near = near.sort_values(["word", "near_n", "near"], ascending=[True, False, True])
            near["n_near"] = near.groupby("word")["near"].transform("size")
            yield near.drop_duplicates("word")[["word", "n_near", "near_n", "near"]]


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following the forms of (word, form) leads to.

    Each round doubles the steps taken.  A form is twice as frequent as its word, so even
    the longest chain takes few rounds.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = saved(sized_join(roots, onward, "root", "left"), "roots")
        roots = step.select("word", F.coalesce("further", "root").alias("root"))
        if step.filter("further is not null").isEmpty():
            return roots


def word_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO
) -> DataFrame:
    """One row per word of all texts: word, form, root, n, n_near, form_n.

    A word is a longest run of Latin letters (up to U+00FF), with A-Z in lower case, that has at
    least ``min_letters`` letters and ``n`` >= ``min_count`` uses.  ``n_near`` counts the words
    that differ from it by exactly one inserted, deleted or replaced letter.  ``form`` is the most
    frequent of these (of equally frequent ones the first in code-point order) and ``form_n`` its uses,
    if it has at least ``ratio`` times the word's uses; otherwise both are null.  ``root`` is where
    following the forms leads to, the word itself if it has none.  Null texts have no words, repeated
    rows count again, and other columns are ignored.
    """
    if min_letters < 2 or ratio < 2:
        raise ValueError("words need at least two letters, and forms twice the uses of a word")
    words = saved(word_counts(docs, min_letters, min_count), "words")
    dealt = deal_blocks(with_halves(words), "half", "word", BLOCK_WORDS, words)
    near = (
        dealt.mapInPandas(searched, "word string, n_near long, near_n long, near string")
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"),
        )
    )
    frequent = -F.col("best.less") >= ratio * F.col("n")
    known = saved(
        sized_join(words, saved(near, "near"), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "known",
    )
    roots = last_forms(known.filter("form is not null"))
    return sized_join(known, roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
