"""Repeated rows, missing ids, unusual lengths and very long texts, made up for these tests."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import embedding_dedup, exact_dedup, language, mixing, near_duplicates, toxicity, url_lists, words


def test_vectors_of_every_length_are_compared(spark):
    draw = np.random.default_rng(2)
    rows = []
    for size, count in ((8, 60), (3, 4), (1, 2)):
        base = draw.normal(size=(count, size))
        rows += [(v + 1e-4 * draw.normal(size=size)).tolist() for v in base for _ in range(2)]
    rows = [(i, v, 1) for i, v in enumerate(rows)] + [(0, rows[0], 1), (0, rows[0], 1), (900, [0.0] * 8, 1), (901, [], 1)]
    found = embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    ).collect()

    def linked(a, b):
        return len(a) == len(b) and any(a) and any(b) and np.dot(a, b) >= 0.98 * np.linalg.norm(a) * np.linalg.norm(b)

    expected = Counter((i, sum(linked(v, w) for _, w, _ in rows) - bool(v and any(v))) for i, v, _ in rows)
    assert Counter((r.vec_id, r.n_links) for r in found) == expected


def test_near_copies_count_repeated_and_nameless_rows(spark):
    draw = random.Random(1)
    base = ["".join(draw.choices("abcdef", k=5)) for _ in range(200)]
    near, other = [*base[:-1], "changed"], base[::-1]
    texts = [(7, base), (7, base), (3, near), (None, near), (None, other), (9, other), (5, ["alone"]), (None, [])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    rows = Counter((r.doc_id, r.n_links, r.group_id) for r in found)
    assert rows == Counter(
        [(7, 3, 3), (7, 3, 3), (3, 3, 3), (None, 3, 3), (None, 1, 9), (9, 1, 9), (5, 0, 5), (None, 0, None)]
    )
    assert sum(r.kept for r in found) == 4


def test_rows_without_an_id_are_copies_wherever_the_text_is(spark):
    texts = [(1, "old"), (None, "OLD"), (100, "new"), (None, "new"), (None, "own")]
    found = exact_dedup.deduplicated(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    rows = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found)
    assert rows == Counter([(1, 1, 2, True), (None, 1, 2, False), (100, 100, 2, True), (None, 100, 2, False), (None, None, 1, True)])


def test_windows_cross_the_parts_of_a_long_text(monkeypatch):
    monkeypatch.setattr(words, "TEXT_WORDS", 64)
    table = words.WordTable(1, lambda found: np.array([[float(word)] for word in found]))
    text = " ".join(map(str, range(1, 301)))
    seen = set()
    for _, rows in table.rows([text], toxicity.STRIDE):
        for window in table.numbers[toxicity.windows(rows)][:, :, 0]:
            seen.add(tuple(window[window > 0].astype(int)))
    width, step = toxicity.WINDOW_WORDS, toxicity.STRIDE
    assert {tuple(range(at, at + width)) for at in range(1, 301 - width, step)} <= seen


def test_a_large_target_holds_beside_thousands_of_sources():
    volumes = {"large": 10**9} | {f"s{i}": 1000 for i in range(5000)}
    weights = mixing.whole_weights(volumes, {"large": 0.5} | {f"s{i}": 0.5 / 5000 for i in range(5000)})
    assert abs(weights["large"] / sum(weights.values()) - 0.5) < 0.01


def test_texts_of_numerals_have_no_language(spark):
    rows = [(i, "the cat sat on the mat " * 9, "en") for i in range(20)] + [(90, "½ ² Ⅷ 12 _ ٣", None), (91, "½ cat", None)]
    found = language.identified_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id: r.lang_pred for r in found.filter("doc_id >= 90").collect()} == {90: "und", 91: "en"}


def test_entries_may_be_urls_and_paths_keep_their_case(spark):
    day = F.lit("2024-01-01").cast("timestamp")
    entries = ["Bad.example/", "http://evil.example", "host.example:80/Ab/"]
    changes = spark.createDataFrame([("spam", e, True) for e in entries], "list_name string, entry string, added boolean")
    urls = ["http://bad.example/x", "https://www.EVIL.example", "http://host.example/Ab/c?q", "http://host.example/aB", "http://ok.example"]
    captures = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_lists.judged_captures(captures.withColumn("fetched_at", day), changes.withColumn("changed_at", day))
    assert {r.page_id for r in found.collect() if r.blocked} == {0, 1, 2}
    empty = url_lists.judged_captures(captures.withColumn("fetched_at", day), changes.withColumn("changed_at", day).limit(0))
    assert not any(r.blocked for r in empty.collect()) and empty.count() == 5
