"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed rules and are
always reported.  Names of people, secrets such as access tokens, national numbers and local
phone numbers are only candidates.  For every span three labelers vote: its form, a gazetteer and the words
before it.  Expectation-maximisation estimates how far each labeler can be trusted,
for each kind of span and without any labelled example.  The votes, so weighed, train a classifier on the look
and surroundings of a span, which accepts or rejects the candidates.

Everything runs as column expressions; only counts of vote patterns and of hashed
features, both of fixed number, come to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_table, saved

# Each pattern starts only where a run of its characters does or where the last match
# ended, which finds the same spans as a plain search in time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for a pattern to be worth a search.
SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

# Forms of address, and words that open a sentence right before a name.
TITLES = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Señora?|Sra?|Don|Doña|Monsieur|Madame|Mme|Mlle)\.?"
OPENERS = r"(?:Contact|Dear|Hello|Call|Write|From|By|Liebe|Lieber|Hallo|Hola|Querid[oa]|Bonjour|Cher|Chère)"
CANDIDATES = {
    "person": rf"(?<!\p{{L}})(?!{OPENERS}\b)(?:{TITLES} \p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)?"
    r"|\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2})",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{20,}+={0,2}",
    "national_id": r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
KINDS = [*PATTERNS, *CANDIDATES]

# Forms that hold up to a closer look.
STRICT = {
    "email": r"^[A-Za-z0-9][A-Za-z0-9._%+-]*@.*\.[A-Za-z]{2,}$",
    "ip": r"^(?!0|127|255)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+[1-9]",
    "person": rf"^{TITLES} ",
    "secret": r"^(?:[0-9a-f]{32,}|(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_+=-]+)$",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "local_phone": r"^\(?[2-9][0-9]{2}\)?[ .-][2-9]",
}
# Given names that are common where the four languages of the corpora are spoken.
GIVEN_NAMES = (
    "alejandro ana andreas anna antonio camille carlos carmen charles charlotte claire claudia daniel david "
    "elena elizabeth emily emma françois hans isabel jack jacques james jean jennifer johannes john jose josé juan "
    "julia jürgen karl katharina klaus laura louis lucas lucía luis manuel maria marie maría martin mary michael "
    "miguel nicolas olivia pablo patricia paul peter philippe pierre robert sabine sarah sofia sophie stefan susan "
    "thomas ursula william wolfgang"
).split()
# Mail providers, country codes, area codes, and the prefixes by which issuers mark their keys.
KNOWN_PARTS = (
    r"@(?:gmail|hotmail|outlook|yahoo|icloud|mail[0-9]*|gmx|web|proton)\b|"
    r"^\+(?:1|33|34|44|49|52|61|81|86|91)\b|^\(?(?:202|212|213|303|305|312|415|512|617|650|702|713|818)\b|"
    r"^(?:sk_|pk_|gh[opsu]_|AKIA|xox[abp]-|eyJ)"
)
CUES = (
    r"(?iu)\b(?:e-?mail|contact|write to|call|phone|tel|mobile|fax|card|visa|address|ip|ssn|social security|"
    r"born|name|passport|signed|regards|from|dear|kontakt|telefon|liebe|lieber|gruß|correo|llame|llamo|querid[oa]|"
    r"saludos|appelez|courriel|appelle|cher|chère|token|secret|password|passwd|pwd|api[_ -]?key|access[_ -]?key|"
    r"passwort|kennwort|contraseña|clave|mot de passe|jeton)\b[^\n]{0,20}$"
)
CONTEXT_CHARS = 40
FEATURE_SLOTS = 512
EM_ROUNDS = 100


def found_spans(text: Column, pattern: str, worth: Column) -> Column:
    """Leftmost non-overlapping matches as (start, end, value, before), by code points."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.array().cast("array<struct<start:long,end:long,value:string,before:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            part["hit"].alias("value"),
            F.substring(part["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
        )
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    parts = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull())
    start = F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("spans"))
    return F.when(worth & text.rlike(pattern), F.aggregate(parts, start, add, lambda s: s["spans"])).otherwise(nothing)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right Luhn check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * (F.lit(2) - place % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return ~value.rlike(r"(?:^|\.)0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")
    if kind == "card":
        return F.length(digits).between(14, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _valid(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda span: _is_valid(kind, span["value"]))


def _count(kind: str) -> Column:
    """How many spans of a fixed kind there are."""
    return F.size(F.filter("base", lambda span: span["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")


def gazetteer(given_names: Sequence[str]) -> str:
    """A pattern for values that hold a listed name or another known part."""
    return rf"(?iu:\b(?:{'|'.join(given_names)})\b)|{KNOWN_PARTS}" if given_names else KNOWN_PARTS


def _described(kind: str, spans: Column, known: str) -> Column:
    """Spans with their kind, the labelers' votes as a number, and hashed features."""

    def describe(span: Column) -> Column:
        value, before = span["value"], span["before"]
        votes = (
            F.when(value.rlike(STRICT[kind]), 4).otherwise(0)
            + F.when(value.rlike(known), 2).otherwise(0)
            + F.when(before.rlike(CUES), 1).otherwise(0)
        )
        # Titles and listed parts stand out; long runs of letters and digits look alike.
        look = F.regexp_replace(F.regexp_replace(value, rf"^{TITLES} ", "% "), known, "#")
        look = F.regexp_replace(look, r"(?=\p{L}*[0-9])[\p{L}0-9]{20,}", "*")
        look = F.regexp_replace(F.regexp_replace(look, "[0-9]", "9"), r"\p{L}+", "a")
        last_word = F.lower(F.regexp_extract(before, r"(\p{L}*)[^\p{L}\n]*$", 1))
        features = [F.concat(F.lit(f"{kind} looks "), look), F.concat(F.lit(f"{kind} after "), last_word)]
        slots = [F.pmod(F.xxhash64(x), F.lit(FEATURE_SLOTS)).cast("int").alias(n) for x, n in zip(features, ("look", "after"), strict=True)]
        return F.struct(
            span["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            span["end"].alias("end"),
            votes.alias("votes"),
            *slots,
        )

    return F.transform(spans, describe)


def all_spans(docs: DataFrame, given_names: Sequence[str] = GIVEN_NAMES) -> DataFrame:
    """(doc_id, base, candidates): valid spans of the fixed patterns, and the further candidates."""
    known = gazetteer(given_names)
    text = F.col("text")
    base = []
    for kind, pattern in PATTERNS.items():
        worth = text.contains(SIGNS[kind]) if SIGNS[kind] else F.lit(True)
        base.append(_described(kind, _valid(kind, found_spans(text, pattern, worth)), known))
    more = [_described(kind, found_spans(text, pattern, F.lit(True)), known) for kind, pattern in CANDIDATES.items()]
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.sort_array(F.concat(*base)).alias("base"), F.sort_array(F.concat(*more)).alias("more")
    )
    apart = F.filter(
        "more", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    )
    return found.select("doc_id", "base", apart.alias("candidates"))


def estimate_reliability(counts: dict[int, int]) -> dict[int, float]:
    """For each vote pattern among spans of a kind, the probability that one is personal data.

    Two classes of span are assumed, within each of which the labelers err independently.
    Expectation-maximisation starts from the share of votes in favour.
    """
    belief = {votes: 0.1 + 0.8 * votes.bit_count() / 3 for votes in counts}
    for _ in range(EM_ROUNDS):
        yes = sum(n * belief[v] for v, n in counts.items())
        no = sum(n * (1 - belief[v]) for v, n in counts.items())
        odds = {votes: math.log((yes + 1) / (no + 1)) for votes in counts}
        for bit in (1, 2, 4):
            in_yes = (1 + sum(n * belief[v] for v, n in counts.items() if v & bit)) / (yes + 2)
            in_no = (1 + sum(n * (1 - belief[v]) for v, n in counts.items() if v & bit)) / (no + 2)
            for votes in counts:
                ratio = in_yes / in_no if votes & bit else (1 - in_yes) / (1 - in_no)
                odds[votes] += math.log(ratio)
        belief = {votes: 1 / (1 + math.exp(-max(min(x, 30), -30))) for votes, x in odds.items()}
    return belief


def train_span_classifier(spans: DataFrame) -> dict[str, list[float]]:
    """Log odds for the prior and for each hashed feature, from the weighed votes of all spans.

    Counts are smoothed towards the prior, so that a feature seen rarely says little either way.
    """
    votes = spans.select(F.explode(F.concat("base", "candidates")).alias("span")).select("span.*")
    tallies = votes.groupBy("kind", "votes").count().collect()
    weights = [0.5] * (8 * len(KINDS))
    for kind in range(len(KINDS)):
        belief = estimate_reliability({r["votes"]: r["count"] for r in tallies if r["kind"] == kind})
        for pattern, probability in belief.items():
            weights[8 * kind + pattern] = probability
    place = 8 * F.col("kind") + F.col("votes") + 1
    weighed = votes.withColumn("yes", F.element_at(F.array(*map(F.lit, weights)), place))
    total = weighed.agg(F.sum("yes"), F.sum(1 - F.col("yes"))).first()
    yes, no = (total[0] or 0.0) + 1, (total[1] or 0.0) + 1
    model = {"prior": [math.log(yes / no)]}
    for feature in ("look", "after"):
        odds = [0.0] * FEATURE_SLOTS
        for slot, in_yes, in_no in (
            weighed.groupBy(feature).agg(F.sum("yes"), F.sum(1 - F.col("yes"))).collect()
        ):
            share = yes / (yes + no)
            odds[slot] = math.log((in_yes + share) / yes) - math.log((in_no + 1 - share) / no)
        model[feature] = odds
    return model


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def personal_data(docs: DataFrame, given_names: Sequence[str] = GIVEN_NAMES) -> DataFrame:
    """Spans of personal data per document: doc_id, counts of the fixed kinds, base_spans, spans.

    Spans read kind:start:end in code points, end exclusive, by start and then by kind.
    ``base_spans`` has those of the fixed patterns, ``spans`` the accepted candidates too.
    ``given_names`` is the gazetteer of names, up to a few thousand of them.
    Null texts count as empty and have none.  Repeated rows are answered one by one.
    """
    found = saved(all_spans(docs, given_names), "spans")
    model = train_span_classifier(found)
    look, after = (F.array(*map(F.lit, model[x])) for x in ("look", "after"))

    def accepted(span: Column) -> Column:
        return F.lit(model["prior"][0]) + F.element_at(look, span["look"] + 1) + F.element_at(after, span["after"] + 1) > 0

    every = F.sort_array(F.concat("base", F.filter("candidates", accepted)))
    return found.select("doc_id", *map(_count, PATTERNS), _listed(F.col("base")).alias("base_spans"), _listed(every).alias("spans"))


def personal_data_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of the spans of the fixed patterns."""
    found = personal_data(read_table(spark, base_dir, "documents"))
    digest = F.sha2(F.col("base_spans"), 256).alias("base_sha256")
    return found.select("doc_id", *[f"n_{kind}" for kind in PATTERNS], digest, "spans")
