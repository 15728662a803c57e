"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines on character n-grams separate the families from each
other, and each two languages of one family.  Because the machines are linear and the
n-grams stay within words, a text's decision value is the mean over its words, and each
distinct word is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labelled import held_out, training_texts
from marquee.llm.tables import read_table
from marquee.llm.words import WordTable, ngram_slots, plain_words

# Languages of one family are told apart after the family is known.  A language that
# is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ca", "ro"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg"),
}
UNKNOWN = "und"
FEATURES = 4096
NGRAMS = (1, 2, 3, 4)
ROWS_PER_LANGUAGE = 1000
EPOCHS = 30
PENALTY = 1e-3


def describe_words(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Mean weights of each word's n-grams, then 1; all 0 for a word without letters."""
    plain = plain_words(words, digits=False)
    slots, whole, starts = ngram_slots(plain, NGRAMS, FEATURES)
    total = np.add.reduceat((weights[slots] * whole[:, :, None]).sum(0), starts)
    total /= np.add.reduceat(whole.sum(0), starts)[:, None]
    lettered = np.array([word != "" for word in plain])[:, None]
    return np.hstack([total, np.ones((len(plain), 1))]) * lettered


def text_features(text: str) -> np.ndarray:
    """Mean n-gram counts of the text's words; each word's counts sum to one."""
    plain = [word for word in plain_words(text.split(), digits=False) if word]
    if not plain:
        return np.zeros(FEATURES, np.float32)
    slots, whole, starts = ngram_slots(plain, NGRAMS, FEATURES)
    each = np.add.reduceat(whole.sum(0), starts)
    share = np.repeat(1 / each, np.diff([*starts, slots.shape[1]]))
    share = np.broadcast_to(share, slots.shape)
    return (np.bincount(slots[whole], share[whole], FEATURES) / len(plain)).astype(np.float32)


def fit_svm(rows: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine, with the bias last, by dual coordinate descent."""
    rows = np.hstack([rows, np.full((len(rows), 1), 0.1, np.float32)])
    signs = np.where(positive, 1.0, -1.0)
    norms, alpha = (rows**2).sum(1), np.zeros(len(rows))
    share = np.where(positive, 1 / max(positive.sum(), 1), 1 / max((~positive).sum(), 1))
    ceiling = share / (2 * PENALTY)
    weights, random = np.zeros(rows.shape[1]), np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            moved = alpha[i] + (1 - signs[i] * (rows[i] @ weights)) / norms[i]
            moved = min(max(moved, 0.0), ceiling[i])
            weights += (moved - alpha[i]) * signs[i] * rows[i]
            alpha[i] = moved
    weights[-1] *= 0.1
    return weights


class LanguageModel:
    """Decision functions between families and between the languages of a family."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
        self.families: dict[str, list[str]] = {}
        for lang in self.languages:
            self.families.setdefault(family_of.get(lang, lang), []).append(lang)
        rows, langs = np.array([text_features(x) for x in texts]).reshape(-1, FEATURES), np.array(languages)
        fams = np.array([family_of.get(lang, lang) for lang in languages])
        duels = [(fams, pair) for pair in combinations(self.families, 2)]
        duels += [(langs, pair) for group in self.families.values() for pair in combinations(group, 2)]
        self.pairs = [pair for _, pair in duels]
        fitted = [self._duel(rows, names, pair) for names, pair in duels]
        self.weights = np.array(fitted).reshape(len(fitted), FEATURES + 1).T

    @staticmethod
    def _duel(rows: np.ndarray, names: np.ndarray, pair: tuple[str, str]) -> np.ndarray:
        chosen = np.isin(names, pair)
        return fit_svm(rows[chosen], names[chosen] == pair[0])

    def word_table(self) -> WordTable:
        """For words: their part of each decision value, then 1 if they have a letter."""
        return WordTable(len(self.pairs) + 1, lambda words: describe_words(words, self.weights[:-1]))

    def _winner(self, names: list[str], margins: dict) -> tuple[str, float]:
        """The name that wins most duels, then by the larger margins; and its weakest margin."""
        if len(names) == 1:
            return names[0], np.inf

        def own(name: str) -> list[float]:
            return [m if pair[0] == name else -m for pair, m in margins.items() if name in pair and set(pair) <= set(names)]

        best = max(names, key=lambda name: (sum(m > 0 for m in own(name)), sum(own(name))))
        return best, min(own(best))

    def decide(self, values: np.ndarray) -> tuple[str, float]:
        """Language and score from the mean of the word values."""
        margins = dict(zip(self.pairs, values + self.weights[-1], strict=True))
        family, sure = self._winner(list(self.families), margins)
        language, surer = self._winner(self.families[family], margins)
        return language, float(1 / (1 + np.exp(-3 * np.clip(min(sure, surer), -10, 10))))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text; ``und`` and 0 without any letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        words = model.word_table()
        for frame in frames:
            totals = np.zeros((len(frame), words.width))
            for at, part in words.rows(list(frame["text"])):
                totals[at] += words.numbers[part].sum(0, dtype=float)
            known = (totals[:, -1] > 0) & bool(model.languages)
            rows = [
                model.decide(total[:-1] / total[-1]) if is_known else (UNKNOWN, 0.0)
                for total, is_known in zip(totals, known, strict=True)
            ]
            found = pd.DataFrame(rows, columns=["lang_pred", "score"])
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True), found], axis=1)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double"
    )


def identified_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score, learned from the table's own ``lang`` values.

    Up to ``ROWS_PER_LANGUAGE`` documents of each language outside the held-out fifth teach
    the model.  A text without letters, null ones included, is ``und`` with score 0, and so
    is every text if no document has a language.
    """
    known = docs.filter(F.col("lang").isNotNull() & ~held_out())
    sample = training_texts(docs, known.select("doc_id", F.col("lang").alias("target")), ROWS_PER_LANGUAGE)
    model = LanguageModel(list(sample["text"]), list(sample["target"]))
    return predict_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document."""
    return identified_languages(read_table(spark, base_dir, "documents"))
