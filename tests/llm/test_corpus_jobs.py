"""Corpus jobs against brute force, exact round trips and held-out rows.

All texts, addresses, numbers and words of abuse here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import (
    embedding_dedup,
    exact_dedup,
    fuse_filter,
    language,
    licenses,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    recurrent,
    toxicity,
    url_lists,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, slot int"


def words(seed, count, stems=("ka", "lo", "mi", "ru", "te", "so", "va")):
    draw = random.Random(seed)
    return ["".join(draw.choices(stems, k=draw.randint(1, 4))) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, repeated, cased, near-equal, accented and very long texts."""
    base = words(1, 120)
    near = [*base[:60], "other", *base[61:]]
    texts = [None, "", "", "  \n ", "One Text", "one text", "ONE TEXT", "ÉTÉ", "été", " ".join(base)]
    texts += [" ".join(near), " ".join(near).upper(), " ".join(words(2, 120)), " ".join(words(3, 30_000))]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i, text, None if i % 4 == 0 else "en", None if i % 5 == 0 else f"s{i % 2}", None, "x", i) for i, text in odd_texts.items()]
    return spark.createDataFrame(rows, DOCS)


def test_filter_finds_all_its_keys_and_few_others():
    for size in (0, 1, 2, 50, 20_000):
        keys = np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size)
        blob = fuse_filter.build(np.concatenate([keys, keys]))
        assert fuse_filter.contains(blob, keys).all()
        assert fuse_filter.contains(blob, np.arange(10_000)).mean() < 0.02


def test_exact_copies_match_brute_force(docs, odd_texts):
    groups = defaultdict(list)
    for i, text in odd_texts.items():
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), key) for key, ids in groups.items() for i in ids}
    assert set(map(tuple, exact_dedup.deduplicated(docs).collect())) == expected


def test_near_copies_match_brute_force(docs, odd_texts):
    def ngrams(text):
        parts = (text or "").lower().split()
        return {tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set()

    sets = {i: ngrams(text) for i, text in odd_texts.items()}
    links = {
        i: {j for j in sets if j != i and a and len(a & sets[j]) >= 0.8 * len(a | sets[j])} for i, a in sets.items()
    }
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    assert {i for i, r in found.items() if r.kept} == {i for i, x in links.items() if i < min(x, default=i + 1)}


def test_crowded_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TEXT_BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "SIGNATURE_BLOCK", 4)
    base = words(4, 300)
    rows = [(i, " ".join([*base[: 10 * i], f"new{i}", *base[10 * i + 1 :]])) for i in range(25)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.n_links, r.linked_classes, r.group_id) for r in found} == {(24, 24, 0)}


def test_packing_round_trip(docs, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = packing.vocabulary_file()
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.path.dirname(vocabulary), "byte_bpe_50k.json"))
    pieces = packing.placed(packing.token_pieces(docs, vocabulary)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.piece, p.start, p.length, np.frombuffer(p.ids, "<u4").tolist()))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in odd_texts.items():
        parts = sorted(by_doc[i])
        assert sum((x[3] for x in parts), []) == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(x[2] == packing.SEQUENCE_TOKENS for x in parts[1:])
    for places in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert len(by_sequence) == -(-sum(p.length for p in pieces) // packing.SEQUENCE_TOKENS)


def test_packing_plan_equals_best_fit_of_single_pieces():
    draw = random.Random(5)
    lengths = sorted((draw.choice([1, 2, 7, 30, 33, 50, 64, 100]) for _ in range(700)), reverse=True)
    rooms = []
    for length in lengths:
        fitting = [room for room in rooms if room >= length]
        room = min(fitting, default=100)
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    plan = packing.plan_places(Counter(lengths), 100)
    assert 1 + max(first + pieces - 1 for _, _, pieces, first, _ in plan) == len(rooms)


def test_mixing_keeps_each_source_within_a_block():
    weights = {"a": 500, "b": 333, "c": 120, None: 47}
    slots = mixing.cycle_slots(weights)
    owner = {slot: source for source, own in slots.items() for slot in own}
    assert sorted(owner) == list(range(1000))
    done = Counter()
    for now in range(1000):
        done[owner[now]] += 1
        assert all(abs(done[s] - (now + 1) * w / 1000) < 1 for s, w in weights.items())


def test_mixed_corpus_has_every_document_once(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 50)
    found = mixing.mixed_order(docs, {"s0": 0.75, "s1": 0.25}).collect()
    assert sorted(r.doc_id for r in found) == list(range(docs.count()))
    assert len({(r.slot, r.place) for r in found}) == len(found)


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(30, 64))
    vectors = [centres[i % 30] + draw.normal(size=64) * 0.1 for i in range(240)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(240, rows[0][1], 0), (241, None, 0), (242, [0.0] * 64, 0), (243, [float("nan")] * 64, 0)]
    rows += [(244, rows[0][1], None), (245, [None, *rows[0][1][1:]], 0), (246, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = np.array([v / np.linalg.norm(v) for v in (np.array(r[1]) for r in rows[:241])])
    label = np.array([r[2] for r in rows[:241]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(241, dtype=bool)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows) and all(found[i].n_links == 0 and found[i].kept for i in range(241, 247))
    links = np.array([found[i].n_links for i in range(241)])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.98 * linked.sum() > 0
    assert found[240].component_id == 0


def test_network_gradients_match_differences():
    draw = np.random.default_rng(0)
    p = {k: v.astype(float) for k, v in recurrent.new_parameters(3).items()}
    inputs, mask, target = draw.normal(size=(6, 5, 3)), np.ones((6, 5), bool), np.array([0, 1, 0, 1, 1.0])
    mask[4:, 2] = False

    def loss():
        x = recurrent.logits(p, inputs, mask)
        return np.mean(np.log1p(np.exp(x)) - target * x)

    for name, slope in recurrent.gradients(p, inputs, mask, target).items():
        flat, at = p[name].reshape(-1), p[name].size // 2
        kept = flat[at]
        flat[at] = kept + 0.01
        above = loss()
        flat[at] = kept - 0.01
        below = loss()
        flat[at] = kept
        assert np.reshape(slope, -1)[at] == pytest.approx((above - below) / 0.02, rel=0.02, abs=1e-5)


def test_toxicity_on_held_out_texts(spark):
    rows = []
    for i in range(500):
        text = words(i, 20 + i % 90)
        if i % 3 == 0:
            text[len(text) // 2] = random.Random(i).choice(["zgrob", "zgrobal", "Pflunk!", "zgrobix"])
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    rows += [(500, None, None), (501, "", None), (502, "***", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity.scored_toxicity(table.drop("toxic"), table.drop("text")).collect()}
    tested = [i for i in range(500) if found[i].held_out]
    assert len(tested) > 50 and sum(found[i].predicted == rows[i][2] for i in tested) >= 0.95 * len(tested)
    assert all(0 <= r.score <= 1 for r in found.values()) and found[500].score == found[501].score == 0


def test_language_on_held_out_texts(spark):
    stems = {"en": ("th", "ing", "wh"), "de": ("sch", "ung", "ö"), "fr": ("eau", "oi", "é"), "es": ("ción", "ll", "ñ"), "xx": ("qq", "zz")}
    rows = [(i, " ".join(words(i, 30, stems[lang])), lang) for i in range(300) for lang in [list(stems)[i % 5]]]
    rows += [(300, None, "en"), (301, "123 !!", "de"), (302, rows[0][1], None)]
    found = {r.doc_id: r for r in language.identified_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].lang_pred == rows[i][2] for i in range(300)) and found[302].lang_pred == "en"
    assert (found[300].lang_pred, found[301].lang_pred) == ("und", "und")


def test_personal_data_matches_plain_search(spark):
    text = "é😀 a@b.c@d.e.f x..y@z-1.com_q@r.st 1.2.3.4.5.6.7.8 256.1.1.1 4111 1111-1111 1111 +1 (555) 010-9999 12 +1234567890123456 "
    texts = [text, text * 3, None, "", "7" * 5000, "a" * 50_000 + "@", "Contact Dr. Anna Kamilo, phone 212-555-0123."]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return kind == "email" or (14 <= len(digits) <= 19 and luhn % 10 == 0 if kind == "card" else 10 <= len(digits) <= 15)

    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        short = text if text and len(text) < 10_000 else ""
        hits = sorted(
            (m.start(), order, m.end(), kind)
            for order, (kind, pattern) in enumerate(patterns.items())
            for m in re.finditer(pattern, short)
            if valid(kind, m.group())
        )
        assert rows[i].base_spans == ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in hits)
        assert set(rows[i].base_spans.split(",")) <= set(rows[i].spans.split(",")) | {""}
    assert rows[1].n_email == 3 * rows[0].n_email > 0


def test_licenses_come_from_the_file_or_the_nearest_folder(spark):
    apache, mit = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    rows = [("LICENSE", apache), ("a/x.txt", "nothing"), ("a/b/LICENSE.md", mit), ("a/b/c/d.txt", None)]
    rows += [("a/b/own.txt", f"Some text. {apache} More text."), ("a/b/own.txt", "repeated path"), (None, mit)]
    found = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {(r.path, r.license, r.found_in) for r in found} == {
        ("LICENSE", "Apache-2.0", "file"),
        ("a/x.txt", "Apache-2.0", ""),
        ("a/b/LICENSE.md", "MIT", "file"),
        ("a/b/c/d.txt", "MIT", "a/b"),
        ("a/b/own.txt", "Apache-2.0", "file"),
    }
    assert len(found) == 5


def test_urls_are_judged_by_the_lists_of_their_day(spark):
    changes = [("spam", "bad.example", True, "2024-01-10"), ("spam", "bad.example", False, "2024-02-10")]
    changes += [("allow", "bad.example/ok", True, "2024-01-20"), ("spam", None, True, "2024-01-01")]
    captures = [
        (1, "http://www.bad.example/x?q=1", "2024-01-09", False),
        (2, "http://www.bad.example/x?q=1", "2024-01-10", True),
        (3, "http://www.BAD.example:80", "2024-02-09", True),
        (4, "http://bad.example/", "2024-02-10", False),
        (5, "https://bad.example/ok/page", "2024-01-19", True),
        (6, "https://bad.example/ok/page", "2024-01-20", False),
        (7, "https://notbad.example/", "2024-01-20", False),
        (8, None, "2024-01-20", False),
        (9, "http://bad.example/", None, False),
    ]
    pages = spark.createDataFrame([c[:3] for c in captures], "page_id long, url string, fetched_at string")
    lists = spark.createDataFrame(changes, "list_name string, entry string, added boolean, changed_at string")
    found = url_lists.judged_captures(pages, lists).collect()
    assert {r.page_id: r.blocked for r in found} == {c[0]: c[3] for c in captures}


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in (
        exact_dedup.deduplicated(none),
        near_duplicates.near_duplicates(none),
        mixing.mixed_order(none),
        packing.placed(packing.token_pieces(none, packing.vocabulary_file())),
        language.identified_languages(none),
        toxicity.scored_toxicity(none, labels),
        personal_data.personal_data(none),
        embedding_dedup.near_duplicate_vectors(vectors),
        licenses.file_licenses(none.select(F.col("source").alias("path"), "text")),
    ):
        assert result.count() == 0


def test_pipeline_keeps_one_clean_document_of_each_group(spark, docs, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = {r.doc_id for r in pipeline.run(spark, str(tmp_path)).collect()}
    # Of the empty texts, the texts that differ in case and the near copies, one each stays.
    assert packed == {2, 3, 6, 7, 9, 12, 13}


def test_first_sequences_keep_the_source_weights(spark, monkeypatch):
    pipeline = pytest.importorskip("corpus_pipeline")
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 4000)
    sources = ["long"] * 80 + ["short"] * 400
    rows = [(i, " ".join(words(i, 1000 if s == "long" else 50)), s) for i, s in enumerate(sources)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("corpus_row", F.col("doc_id"))
    pieces = pipeline.pack_sequences(spark, pipeline.mix_sources(spark, table, ""), "").collect()
    volumes = Counter()
    for _, text, source in rows:
        volumes[source] += len(text) + 1
    weights = mixing.whole_weights(volumes, None)
    ids = sorted({p.sequence_id for p in pieces})
    for part in (4, 2):
        first = set(ids[: len(ids) // part])
        tokens = Counter()
        for p in pieces:
            tokens[sources[p.doc_id]] += p.length * (p.sequence_id in first)
        assert tokens["short"] / tokens.total() == pytest.approx(weights["short"] / sum(weights.values()), abs=0.04)
    plan = packing.plan_places(Counter(p.length for p in pieces), packing.SEQUENCE_TOKENS)
    assert len(ids) == max(first + used for _, _, used, first, _ in plan)


def test_whole_corpus_fills_as_few_sequences_as_it_can(spark, monkeypatch):
    pipeline = pytest.importorskip("corpus_pipeline")
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 2000)
    monkeypatch.setattr(packing, "ORDERED_TOGETHER", 20)
    rows = [(i, " ".join(words(i, 900 if i % 6 == 0 else 60)), None if i % 6 == 0 else "short") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("corpus_row", F.col("doc_id"))
    mixed = pipeline.mix_sources(spark, table, "").cache()
    pieces = pipeline.pack_sequences(spark, mixed, "").collect()
    needed = -(-sum(p.length for p in pieces) // packing.SEQUENCE_TOKENS)
    assert needed > 3 * packing.ORDERED_TOGETHER
    assert {p.sequence_id for p in pieces} == set(range(needed))
    # Any part of the sequences has the sources of the same part of the mixed corpus.
    lengths = Counter()
    for p in pieces:
        lengths[p.doc_id] += p.length
    order = [r.doc_id for r in mixed.orderBy("mix_slot", "mix_place").select("doc_id").collect()]
    for part in (0.1, 0.3, 0.5, 0.8):
        packed = sum(p.length for p in pieces if p.doc_id % 6 and p.sequence_id < part * needed)
        read = short = 0
        for i in order:
            if read < part * lengths.total():
                read += lengths[i]
                short += lengths[i] * (i % 6 > 0)
        assert packed / read == pytest.approx(short / read, abs=0.04)


def test_packed_sequences_decode_to_their_documents(spark, docs, odd_texts):
    pipeline = pytest.importorskip("corpus_pipeline")
    numbered = docs.withColumn("corpus_row", F.col("doc_id"))
    packed = pipeline.pack_sequences(spark, pipeline.mix_sources(spark, numbered, ""), "").cache()
    with open(packing.vocabulary_file(), "rb") as file:
        encoding = packing._encoding(file.read())
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.packed_sequences(packed).collect()}
    assert all(len(ids) <= packing.SEQUENCE_TOKENS for ids in sequences.values())
    found = defaultdict(list)
    for p in packed.drop("ids").orderBy("doc_id", "piece").collect():
        found[p.doc_id] += sequences[p.sequence_id][p.offset : p.offset + p.length]
    assert {i: ids.pop() for i, ids in found.items()} == dict.fromkeys(odd_texts, packing.END_ID)
    assert {i: encoding.decode(ids) for i, ids in found.items()} == {i: text or "" for i, text in odd_texts.items()}
    assert sum(map(len, sequences.values())) == sum(len(ids) + 1 for ids in found.values())


def test_pipeline_tells_rows_of_one_doc_id_apart(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    # Made-up words of abuse: texts with "zgrob" are toxic.
    toxic = [" ".join([*words(i, 20), "zgrob", *words(i + 1000, 20)]) for i in range(200)]
    clean = [" ".join(words(i, 40)) for i in range(2000, 2210)]
    near = " ".join([*words(5000, 100), "other"])
    rows = [(i, text) for i, text in enumerate([*toxic, *clean[:200]])]
    labels = [(i, int(i < 200)) for i in range(400)]
    rows += [(None, clean[200]), (None, clean[201]), (None, clean[201]), (None, toxic[0] + " x")]
    rows += [(900, clean[202]), (900, clean[202]), (900, clean[203]), (900, toxic[1] + " x")]
    rows += [(901, " ".join(words(5000, 100))), (901, near), (901, clean[204]), (None, near + " more"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit(None).cast("string")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = pipeline.run(spark, str(tmp_path)).filter("doc_id is null or doc_id >= 900").collect()
    assert len({p.corpus_row for p in pieces}) == len(pieces)
    with open(packing.vocabulary_file(), "rb") as file:
        encoding = packing._encoding(file.read())
    texts = Counter((p.doc_id, encoding.decode(np.frombuffer(p.ids, "<u4")[:-1].tolist())) for p in pieces)
    expected = [(None, clean[200]), (None, clean[201]), (None, ""), (900, clean[202]), (900, clean[203]), (901, clean[204])]
    similar = texts - Counter(expected)
    assert texts == Counter(expected) + similar and similar.total() == 1
    assert next(iter(similar))[1].startswith(" ".join(words(5000, 100)))


def test_licenses_that_look_alike_are_told_apart(spark):
    gnu = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    bsd = "Copyright (c) 2020, Kamilo. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
    third = "3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or promote products derived from\nthis software without specific prior written permission."
    notices = [
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("Licensed under CC BY-ND 3.0.", "CC-BY-ND-3.0"),
        ("Creative Commons Attribution-ShareAlike 3.0 Unported License", "CC-BY-SA-3.0"),
        ("Licensed under CC0 1.0.", "CC0-1.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        ("This work is licensed under the GNU General Public License.", "GPL"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("Licensed under the GNU Affero General Public License v3.0.", "AGPL-3.0"),
        ("Licensed under the LGPLv2.1.", "LGPL-2.1"),
        ("Licensed under GPL-2.0.", "GPL-2.0"),
        (gnu.format("General", 2), "GPL-2.0"),
        (gnu.format("Lesser General", 3), "LGPL-3.0"),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", "GPL-3.0"),
        ("Licensed under the Mozilla Public License, version 2.0.", "MPL-2.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", "MPL-2.0"),
        ("Licensed under the Eclipse Public License, version 2.0.", None),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("Released under the ISC License.", "ISC"),
        ("Released under the MIT License.", "MIT"),
        ("Copyright 2020 Kamilo Works. All rights reserved.", "All-Rights-Reserved"),
        ("Kamilo Works, all rights reserved", "All-Rights-Reserved"),
        (bsd, "BSD-2-Clause"),
        (bsd + third, "BSD-3-Clause"),
        ("A driving license is needed.", None),
    ]
    rows = [(f"{i}/x", f"Words before.\n{text}\nWords after.") for i, (text, _) in enumerate(notices)]
    found = {r.path: r.license for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    wrong = [(text, found[f"{i}/x"]) for i, (text, name) in enumerate(notices) if found[f"{i}/x"] != name]
    assert wrong == []
