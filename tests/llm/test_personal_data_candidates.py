"""Names, secrets and numbers that weak supervision accepts or rejects. All of them are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import personal_data as pii

TOKEN = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"


@pytest.fixture(scope="module")
def texts():
    """Sentences of four languages with people and secrets, beside capitalised words and long paths."""
    draw = random.Random(5)
    people = ["my name is Laura Jones.", "ich heiße Frau Katharina Weber.", "me llamo Carlos Pérez.", "signed, Mme Claire Petit."]
    plain = ["we saw the Great Northern Railway.", "dort liegt der Große Garten.", "see docs/page-123/of-the-long-manual now."]
    rows = [draw.choice(people) for _ in range(60)] + [draw.choice(plain) for _ in range(240)]
    rows += [f'token = "{draw.getrandbits(160):040x}" here' for _ in range(30)]
    return [*people, *plain, f'password: "{TOKEN}" and on', "SSN 123-45-6789 on file", None, "", *rows]


def test_people_and_secrets_are_accepted_and_other_words_are_not(spark, texts):
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in found.where("doc_id < 11").collect()}

    def values(i):
        return [(k, texts[i][int(a) : int(b)]) for k, a, b in (x.split(":") for x in spans[i].split(",") if x)]

    names = ["Laura Jones", "Frau Katharina Weber", "Carlos Pérez", "Mme Claire Petit"]
    assert [values(i) for i in range(4)] == [[("person", name)] for name in names]
    assert [spans[i] for i in (4, 5, 6, 9, 10)] == [""] * 5
    assert values(7) == [("secret", TOKEN)]
    assert values(8) == [("national_id", "123-45-6789")]


def test_form_gazetteer_and_context_vote(spark):
    rows = [(1, "my name is Dr. Anna Kamilo"), (2, "there was Anna Kamilo"), (3, "there was Grand Kamilo"), (4, f"token={TOKEN}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def votes(*names):
        spans = pii.all_spans(docs, *names).select("doc_id", F.explode("candidates.votes").alias("votes"))
        return dict(map(tuple, spans.collect()))

    assert votes() == {1: 4 + 2 + 1, 2: 2, 3: 0, 4: 4 + 1}
    assert votes(["Grand"]) == {1: 4 + 1, 2: 0, 3: 2, 4: 4 + 1}


def test_reliabilities_recover_the_classes_behind_the_votes():
    draw = random.Random(3)
    right, wrong = {4: 0.9, 2: 0.7, 1: 0.8}, {4: 0.1, 2: 0.05, 1: 0.2}
    counts, personal = {}, {}
    for _ in range(20_000):
        is_personal = draw.random() < 0.3
        votes = sum(bit for bit, p in (right if is_personal else wrong).items() if draw.random() < p)
        counts[votes] = counts.get(votes, 0) + 1
        personal[votes] = personal.get(votes, 0) + is_personal
    belief = pii.estimate_reliability(counts)
    assert all(abs(belief[v] - personal[v] / counts[v]) < 0.1 for v in counts)
