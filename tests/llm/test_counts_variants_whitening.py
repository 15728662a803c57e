"""Token counts, word variants and whitening against libraries and brute force.

All texts and vectors here are made up for the tests.
"""

import math
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from marquee.llm import embedding_whitening, token_counts, word_variants

EXTRA = "word string, n long, half string, x string"


@pytest.fixture(scope="module")
def model():
    with open(token_counts.model_file(), "rb") as file:
        return token_counts.PieceMerges(file.read())


def test_tokens_are_counted_as_by_the_library(model):
    draw = random.Random(3)
    pieces = [model.processor.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    alphabets = ["ab tehino  ", "aa ", "é½漢字\U0001f600 x\n\t", "<s></s>▁ \x00"]
    texts = ["", " ", "\n\n", "a" * 5000, " " * 5000, "Straße <0x0A> </s><unk>", "x y" * 3000]
    texts += [" " * k + end for k in range(70) for end in ("", "a", "½", "▁½ ")]
    texts += ["".join(draw.choices(letters, k=draw.randint(1, 90))) for letters in alphabets for _ in range(400)]
    texts += ["".join(draw.choices(pieces, k=draw.randint(1, 30))) for _ in range(1500)]
    expected = [len(ids) for ids in model.processor.encode(texts, num_threads=1)]
    assert token_counts.TextCounter(model).count(texts) == expected


def test_long_texts_are_counted_in_stretches(model, monkeypatch):
    text = " ".join("of the  oldest   ½ words".split(" ") * 200)
    expected = len(model.processor.encode(text))
    for stretch in (1, 7, 100):
        monkeypatch.setattr(token_counts, "STRETCH_CHARS", stretch)
        assert token_counts.TextCounter(model).count([text]) == [expected]


def test_token_counts_of_odd_documents(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "é"), (2, None), (3, ""), (4, "word " * 5000)]
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], "doc_id long, text string, n_tokens string, n_bytes int")
    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.model_file())
    expected = [
        (i, len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 4096) for i, t in rows
    ]
    found = token_counts.token_counts(docs, token_counts.model_file()).collect()
    assert Counter(map(tuple, found)) == Counter(expected)
    assert token_counts.token_counts(docs.limit(0), token_counts.model_file()).collect() == []


def edits(word, alphabet):
    """All words one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
    return (near | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def variants_by_brute_force(counts):
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    alphabet = {c for w in known for c in w}
    near = {w: [v for v in edits(w, alphabet) if v in known] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v)) for w in known if near[w]}
    form = {w: v for w, v in best.items() if known[v] >= 2 * known[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


@pytest.mark.parametrize("block", [2048, 7])
def test_variants_match_brute_force(spark, monkeypatch, block):
    # Blocks of 7 words split the larger groups.
    monkeypatch.setattr(word_variants, "BLOCK_WORDS", block)
    draw = random.Random(block)
    counts = Counter()
    for _ in range(900):
        word = "".join(draw.choices("abÿ", k=draw.randint(3, 9)))
        counts[word] += draw.choice([1, 2, 3, 5, 9, 30])
    counts.update({"aaaaaa" * 40: 3, "aaaaaa" * 40 + "b": 9, "eight": 3, "eighty": 6, "eightys": 12, "eigty": 24})
    words = [w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(words)
    texts = [" ".join(words[i::50]) for i in range(50)] + [None, "", "1 2 _"]
    texts[0] = texts[0].upper().replace("Ÿ", "ÿ").replace(" ", "漢\n")
    docs = spark.createDataFrame([(t, "x", 1, "x", "x") for t in texts], "text string, " + EXTRA)
    assert set(map(tuple, word_variants.word_variants(docs).collect())) == variants_by_brute_force(counts)


def test_no_words_have_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("ab cd",)], "text string")
    assert word_variants.word_variants(docs).collect() == []
    assert word_variants.word_variants(docs.limit(0)).collect() == []


def test_whitened_vectors_match_plain_covariances(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).tolist()
    vectors[7][2] = 3.0e6  # squares of this entry's steps leave 64 bits when added up
    rows = [(i, v) for i, v in enumerate(vectors)] + [(None, vectors[0]), (5, vectors[5])]
    odd = [None, [], [1.0, None], [math.nan] * 6, [math.inf] * 6, [1e300] * 6]
    frame = spark.createDataFrame(
        [(i, v, "x") for i, v in [*rows, *((900, v) for v in odd)]], "vec_id long, embedding array<double>, n string"
    )
    found = embedding_whitening.whitened(frame, 4).collect()
    assert Counter(r.vec_id for r in found) == Counter(i for i, _ in rows)

    x = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in rows}
    fit = sorted(set(map(tuple, x.values())))
    n, sums = len(fit), [sum(column) for column in zip(*fit, strict=True)]
    centered = np.array([[v * n - s for v, s in zip(row, sums, strict=True)] for row in fit], float) / n
    values, axes = np.linalg.eigh(centered.T @ centered / n)
    values, axes = values[::-1], axes[:, ::-1]
    for row in found:
        exact = [n * v - s for v, s in zip(x[row.vec_id], sums, strict=True)]
        assert (row.n, row.deviation) == (n, sum(v * v for v in exact))
        expected = np.array(exact, float) / n @ axes[:, :4] / np.sqrt(values[:4])
        assert np.allclose(np.abs(row.whitened), np.abs(expected), atol=1e-6)
        assert np.allclose(row.explained, values[:4] / values.sum(), rtol=1e-6)
        # The large entry costs the small directions digits.
        assert row.identity_error < 1e-4


def test_equal_and_unlike_vectors_are_whitened(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.n, r.deviation, r.whitened) for r in embedding_whitening.whitened(one).collect()] == [(1, 0, [])] * 2
    assert embedding_whitening.whitened(one.limit(0)).collect() == []
    mixed = spark.createDataFrame([(1, [1.0]), (2, [3.0]), (3, [1.0, 0.0]), (4, [0.0, 0.0])], one.schema)
    found = {r.vec_id: (r.n, [abs(v) for v in r.whitened]) for r in embedding_whitening.whitened(mixed).collect()}
    assert found == {i: (2, [1.0]) for i in (1, 2, 3, 4)}
