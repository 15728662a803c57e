"""Token counts under a byte-pair SentencePiece model, by merging many words at a time.

Texts are cut into words, and each distinct word is merged once, together with many
others: all their symbols lie in one array, and in each round every word applies the pair
that ranks first in it.  What is left when no pair joins any more is counted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_table

TOKEN_LIMIT = 4096
# How the model writes a space.
SPACE = "▁"
# Long texts are read in stretches of about so many characters, cut between words.
STRETCH_CHARS = 1_000_000
# Distinct words whose counts a task remembers before it starts anew.
MAX_WORDS = 200_000
MAX_REMEMBERED_CHARS = 64

WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
NO_PAIR = np.int64(2**31 - 1)


def model_file() -> str:
    """The default model: piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceMerges:
    """The merges of a model as arrays: which two symbols join, at which rank, into what."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        if not any(map(self.processor.is_byte, ids)):
            raise ValueError("the model must spell unknown characters as bytes")
        special = (self.processor.is_byte, self.processor.is_control, self.processor.is_unknown)
        score = {
            self.processor.id_to_piece(i): self.processor.get_score(i)
            for i in ids
            if not any(kind(i) for kind in special)
        }
        if any(WORD_START.search(piece) for piece in score):
            raise ValueError("the model must not have pieces that go on after a space")

        ranks = {value: rank for rank, value in enumerate(sorted(set(score.values()), reverse=True))}
        letters = sorted({letter for piece in score for letter in piece})
        # Symbols are numbered from 1: letters first, then longer pieces.  0 never joins.
        symbol = {text: i for i, text in enumerate([*letters, *(p for p in score if len(p) > 1)], 1)}
        self.letters = np.array([ord(letter) for letter in letters], np.int64)
        self.known = np.array([letter in score for letter in letters], bool)
        self.symbols = len(symbol) + 1
        joins = sorted(
            (symbol[piece[:cut]] * self.symbols + symbol[piece[cut:]], ranks[value], symbol[piece])
            for piece, value in score.items()
            for cut in range(1, len(piece))
            if piece[:cut] in symbol and piece[cut:] in symbol
        )
        self.pairs, self.ranks, self.joined = (np.array(column, np.int64) for column in zip(*joins, strict=True))
        # Letters that stand side by side in some piece: elsewhere no merge can ever reach across.
        beside = {(a, b) for piece in score for a, b in zip(piece, piece[1:], strict=False)}
        self.beside = np.array(sorted(symbol[a] * self.symbols + symbol[b] for a, b in beside), np.int64)
        # Runs of spaces rank last and equal, so they fill up from the left, longest piece by
        # longest piece.  Full pieces of long runs are then counted without merging them.
        runs = {len(piece): value for piece, value in score.items() if len(piece) > 1 and not piece.strip(SPACE)}
        last = bool(runs) and set(runs.values()) == {min(score.values())}
        self.longest_run = max(runs) if last else 0

    def _find(self, table: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, pairs), len(table) - 1)
        return at, table[at] == pairs

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, found = self._find(self.pairs, left * self.symbols + right)
        return np.where(found, self.ranks[at], NO_PAIR), self.joined[at]

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word; words are never empty."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        at, found = self._find(self.letters, codes)
        symbols = np.where(found, at + 1, 0)
        plain = ~found | ~self.known[at]
        weight = np.where(plain, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000), 1)
        # A chunk is a stretch of a word across which merges can reach; each has its own rounds.
        _, reach = self._find(self.beside, symbols[:-1] * self.symbols + symbols[1:])
        starts = np.concatenate([[True], ~reach | (word[1:] != word[:-1])])[: len(codes)]
        chunk = np.cumsum(starts) - 1
        counts = np.zeros(len(words), np.int64)
        while len(symbols):
            rank, joined = self._rank(symbols[:-1], symbols[1:])
            rank = np.append(np.where(chunk[1:] == chunk[:-1], rank, NO_PAIR), NO_PAIR)
            joined = np.append(joined, 0)
            first = np.flatnonzero(np.concatenate([[True], chunk[1:] != chunk[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff([*first, len(chunk)]))
            done = lowest == NO_PAIR
            if done.any():
                counts += np.bincount(word[done], weight[done], len(words)).astype(np.int64)
                going = ~done
                symbols, weight, word, chunk, rank, joined, lowest = (
                    a[going] for a in (symbols, weight, word, chunk, rank, joined, lowest)
                )
            if len(symbols):
                merged = self._merged_now(symbols, chunk, rank, joined, lowest)
                symbols[merged], weight[merged] = joined[merged], 1
                stay = np.ones(len(symbols), bool)
                stay[merged + 1] = False
                symbols, weight, word, chunk = (a[stay] for a in (symbols, weight, word, chunk))
        return counts

    def _merged_now(self, symbols, chunk, rank, joined, lowest) -> np.ndarray:
        """Places whose pair merges in this round: those of the lowest rank in their chunk.

        Merging goes from left to right, so of overlapping pairs the first one merges, and a
        merge that makes a pair of the same or a better rank is the last of its chunk's round.
        """
        at = np.flatnonzero(rank == lowest)
        run_start = np.concatenate([[True], np.diff(at) > 1])
        since = np.arange(len(at)) - np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
        at = at[since % 2 == 0]
        made = joined[at]
        before = np.maximum(at - 1, 0)
        left = symbols[before]
        touching = np.flatnonzero(np.diff(at) == 2) + 1
        left[touching] = made[touching - 1]
        after = np.minimum(at + 2, len(symbols) - 1)
        has_left = (at > 0) & (chunk[before] == chunk[at])
        has_right = (at + 2 < len(symbols)) & (chunk[after] == chunk[at])
        renewed = (has_left & (self._rank(left, made)[0] <= rank[at])) | (
            has_right & (self._rank(made, symbols[after])[0] <= rank[at])
        )
        if not renewed.any():
            return at
        # Keep what comes up to the first such merge of each chunk.
        earlier = np.cumsum(renewed) - renewed
        opens = np.concatenate([[True], chunk[at][1:] != chunk[at][:-1]])
        base = np.maximum.accumulate(np.where(opens, earlier, 0))
        return at[earlier == base]


@lru_cache(maxsize=2)
def _merges(model: bytes) -> PieceMerges:
    return PieceMerges(model)


class TextCounter:
    """Counts the tokens of texts and remembers the counts of their words."""

    def __init__(self, merges: PieceMerges):
        self.merges = merges
        self.known: dict[str, int] = {}

    def _stretches(self, text: str) -> Iterator[str]:
        text = self.merges.processor.normalize(text)
        at = 0
        while at < len(text):
            cut = WORD_START.search(text, at + STRETCH_CHARS)
            end = cut.start() if cut else len(text)
            yield text[at:end]
            at = end

    def _shortened(self, word: str) -> tuple[str, int]:
        """The word with fewer leading spaces, and the tokens that were taken away."""
        run = self.merges.longest_run
        if not run or not word.startswith(SPACE * (2 * run)):
            return word, 0
        spaces = len(word) - len(word.lstrip(SPACE))
        full = spaces // run - 1
        return word[full * run :], full

    def count(self, texts: list[str]) -> list[int]:
        totals = [0] * len(texts)
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            for stretch in self._stretches(text):
                waiting.append((i, WORDS.findall(stretch)))
                size += len(stretch)
                if size >= STRETCH_CHARS:
                    self._add(waiting, totals)
                    waiting, size = [], 0
        self._add(waiting, totals)
        return totals

    def _add(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        if len(self.known) > MAX_WORDS:
            self.known = {}
        new = list({word for _, words in waiting for word in words}.difference(self.known))
        if new:
            short = [self._shortened(word) for word in new]
            found = self.merges.count([word for word, _ in short])
            counts = [int(n) + taken for n, (_, taken) in zip(found, short, strict=True)]
            self.known.update(zip(new, counts, strict=True))
        for i, words in waiting:
            totals[i] += sum(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > MAX_REMEMBERED_CHARS:
                del self.known[word]


def token_counts(docs: DataFrame, model: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit.

    ``n_bytes`` is the length of the text in UTF-8.  ``n_tokens`` is the number of tokens
    that the SentencePiece model in the file ``model`` gives the whole text, without marks for
    its begin and end; names of special tokens in a text are ordinary text.  A null text
    counts as empty and has no tokens.  Rows are independent: null and repeated doc_ids keep
    their rows, and other columns are ignored.
    """
    with open(model, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TextCounter(_merges(content.value))
        for batch in batches:
            tokens = pa.array(counter.count(batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), tokens], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents under the default model."""
    return token_counts(read_table(spark, base_dir, "documents"), model_file())
