"""Toxicity scores of whole documents, from a recurrent network over windows of words.

Each word enters the network with what the training texts say about the word itself and
about its character n-grams, so that spellings never seen before still count.  Windows
overlap by half, all of them are scored, and a document is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import recurrent
from marquee.llm.labelled import held_out, training_texts
from marquee.llm.tables import read_table
from marquee.llm.words import WordTable, ngram_slots, plain_words

WINDOW_WORDS = 32
STRIDE = WINDOW_WORDS // 2
# Labelled documents that the model learns from, at most, of either label.
ROWS_PER_LABEL = 2000
EPOCHS = 8
NGRAMS = (3, 4, 5)
NGRAM_SLOTS = 1 << 18
SMOOTHING = 4.0
INPUTS = 3
WINDOWS_AT_ONCE = 4096


class _Evidence:
    """In how many documents of either label each word and character n-gram occurs."""

    def __init__(self, texts: list[str], targets: np.ndarray):
        self.documents = np.bincount(targets, minlength=2) + 1
        self.place: dict[str, int] = {}
        self.ngrams = np.zeros((NGRAM_SLOTS, 2), np.int32)
        seen = []
        for text, target in zip(texts, targets, strict=True):
            words = sorted(set(plain_words(text.split())) - {""})
            seen.append([self.place.setdefault(word, len(self.place) + 1) for word in words])
            if words:
                slots, whole, _ = ngram_slots(words, NGRAMS, NGRAM_SLOTS)
                self.ngrams[np.unique(slots[whole]), target] += 1
        self.words = np.zeros((len(self.place) + 1, 2), np.int32)
        for places, target in zip(seen, targets, strict=True):
            self.words[places, target] += 1

    def _log_odds(self, counts: np.ndarray) -> np.ndarray:
        share = self.documents / self.documents.sum()
        smooth = np.maximum(counts, 0) + SMOOTHING * share
        return np.log(smooth[..., 1] / share[1]) - np.log(smooth[..., 0] / share[0])

    def word_inputs(self, without: np.ndarray | int = 0) -> WordTable:
        """The network's inputs for words, leaving out the counts of one document.

        They are the log odds of the word, and the highest and the mean of its n-grams.
        """
        of_words, of_ngrams = self._log_odds(self.words - without), self._log_odds(self.ngrams - without)
        of_words[0] = 0

        def describe(words: list[str]) -> np.ndarray:
            plain = plain_words(words)
            slots, whole, starts = ngram_slots(plain, NGRAMS, NGRAM_SLOTS)
            odds = of_ngrams[slots]
            top = np.maximum.reduceat(np.where(whole, odds, -np.inf).max(0), starts)
            total = np.add.reduceat(np.where(whole, odds, 0).sum(0), starts)
            count = np.add.reduceat(whole.sum(0), starts)
            own = of_words[[self.place.get(word, 0) for word in plain]]
            inputs = np.stack([own, top, total / np.maximum(count, 1)], axis=1)
            return np.where(np.array([word != "" for word in plain])[:, None], inputs, 0)

        return WordTable(INPUTS, describe)


def windows(rows: np.ndarray) -> np.ndarray:
    """All windows over the rows of a text's words, one a line, filled up with row 0."""
    count = max(1, -(-(len(rows) - STRIDE) // STRIDE))
    padded = np.zeros((count + 1) * STRIDE, np.int64)
    padded[: len(rows)] = rows
    halves = padded.reshape(-1, STRIDE)
    return np.concatenate([halves[:-1], halves[1:]], axis=1)


def _mask(inputs: np.ndarray) -> np.ndarray:
    """Where a window has a word to attend to; one without any attends to its first place."""
    mask = (inputs != 0).any(2)
    mask[0] |= ~mask.any(0)
    return mask


class ToxicityModel:
    """Learns from (text, 0 or 1) and scores texts from 0 to 1."""

    def __init__(self, texts: list[str], targets: list[int], positive_share: float):
        target = np.array(targets, np.int64)
        self.evidence, self.network = _Evidence(texts, target), None
        self.slope, self.shift = 1.0, 0.0
        if len(set(targets)) < 2:
            return
        # A document's own counts are left out of its inputs, as for a text never seen.
        random, chosen, labels = np.random.default_rng(0), [], []
        own = [self.evidence.word_inputs(np.eye(2, dtype=np.int32)[label]) for label in (0, 1)]
        by_label = [[text for text, of in zip(texts, target, strict=True) if of == label] for label in (0, 1)]
        for label in (0, 1):
            for _, rows in own[label].rows(by_label[label], STRIDE):
                inputs = own[label].numbers[windows(rows)]
                strongest = inputs.sum(2).max(1).argmax()
                for at in {strongest} if label else {strongest, random.integers(len(inputs))}:
                    chosen.append(inputs[at])
                    labels.append(label)
        inputs = np.stack(chosen, axis=1)
        self.network = recurrent.train(inputs, _mask(inputs), np.array(labels, np.float32), EPOCHS)
        worst = np.concatenate([self._worst(own[label], by_label[label]) for label in (0, 1)])
        self._calibrate(worst, np.repeat([0, 1], [len(x) for x in by_label]), positive_share)

    def _worst(self, words: WordTable, texts: list[str | None]) -> np.ndarray:
        """The highest window value of each text, and minus infinity for one without words."""
        highest = np.full(len(texts), -np.inf)
        waiting: list[np.ndarray] = []
        places: list[int] = []

        def value() -> None:
            inputs = np.concatenate(waiting).transpose(1, 0, 2)
            values = np.concatenate(
                [
                    recurrent.logits(self.network, part, _mask(part))
                    for at in range(0, inputs.shape[1], WINDOWS_AT_ONCE)
                    for part in [np.ascontiguousarray(inputs[:, at : at + WINDOWS_AT_ONCE])]
                ]
            )
            np.maximum.at(highest, np.repeat(places, [len(x) for x in waiting]), values)
            waiting.clear()
            places.clear()

        size = 0
        for at, rows in words.rows(texts, STRIDE):
            waiting.append(words.numbers[windows(rows)])
            places.append(at)
            size += len(waiting[-1])
            if size >= WINDOWS_AT_ONCE:
                value()
                size = 0
        if waiting:
            value()
        return highest

    def _calibrate(self, worst: np.ndarray, target: np.ndarray, positive_share: float) -> None:
        """Logistic regression of the label on the worst window, at the labels' true shares."""
        share = target.mean()
        weight = np.where(target == 1, positive_share / share, (1 - positive_share) / (1 - share))
        rows = np.stack([worst, np.ones(len(worst))], axis=1).astype(float)
        solution = np.array([1.0, 0.0])
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(rows @ solution, -30, 30)))
            curve = (rows * (weight * chance * (1 - chance))[:, None]).T @ rows + np.eye(2) * 0.1
            slope = rows.T @ (weight * (target - chance)) - 0.1 * (solution - [1.0, 0.0])
            solution = solution + np.clip(np.linalg.solve(curve, slope), -1, 1)
        self.slope, self.shift = max(float(solution[0]), 0.05), float(solution[1])

    def scores(self, words: WordTable, texts: list[str | None]) -> np.ndarray:
        """Scores of whole texts; 0 for texts without words and for a model without examples."""
        if self.network is None:
            return np.zeros(len(texts))
        worst = self._worst(words, texts)
        values = 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -30, 30)))
        return np.where(np.isfinite(worst), values, 0.0)


def learned_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learned from labelled documents outside the held-out fifth."""
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").alias("target"))
    share = known.agg(F.avg("target")).first()[0] or 0.0
    sample = training_texts(docs, known, ROWS_PER_LABEL)
    return ToxicityModel(list(sample["text"]), list(sample["target"]), share)


def toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    """The score of the column ``text``: 0 to 1, and 0 for null texts and those without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        words = model.evidence.word_inputs()
        for texts in batches:
            yield pd.Series(model.scores(words, list(texts)))

    return score("text")


def scored_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    ``labels`` has doc_id and toxic (0 or 1; other values are ignored).  Repeated rows get
    the same score.  If the labels name no document or only one kind, all scores are 0.
    """
    score = toxicity(docs.sparkSession, learned_model(docs, labels))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document."""
    return scored_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
