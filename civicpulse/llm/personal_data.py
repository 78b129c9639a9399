"""Personal data found by weak supervision.

Fixed patterns find addresses and numbers whose form alone is proof. Looser
patterns propose further spans, on which three labelers vote: one knows strict
forms, one a gazetteer of name and place words, one the words that stand before
a span. No span has a true label, so expectation-maximisation estimates how
reliable each labeler is from how often they agree, and its posteriors train a
final classifier, which decides on the proposed spans.

Spans are cut with Spark's string functions alone. The model is fitted on a
table of vote patterns, which has at most a few dozen rows however large the
corpus is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.sources.tables import read_table

_LOCAL = r"[A-Za-z0-9._%+-]"
#: Each pattern takes a whole run of its characters at once, so long runs cost no more than short ones.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
BASE_KINDS = ("email", "ip", "card", "phone")

GIVEN_NAMES = (
    "Anna", "Carlos", "David", "Elena", "Emma", "Giulia", "Hans", "James", "John", "Jean", "Juan", "Klaus", "Laura",
    "Luca", "Maria", "Mario", "Marie", "Mary", "Michael", "Paul", "Peter", "Pierre", "Robert", "Sarah", "Sofia", "Thomas",
)
STREET_WORDS = ("Street", "Avenue", "Road", "Strasse", "Rue", "Via", "Calle")
GAZETTEER = GIVEN_NAMES + STREET_WORDS

_CAPITALISED = r"\p{Lu}[\p{L}\p{M}'’-]*\p{Ll}"
_STREET = "(?:" + "|".join(STREET_WORDS) + ")"
_HOUSE = r"[0-9]{1,4}[A-Za-z]?"
_NO_LETTER_BEFORE, _NO_LETTER_AFTER = r"(?<![\p{L}\p{M}0-9])", r"(?![\p{L}\p{M}0-9])"
_HOUSE_AFTER = rf",?\x20{_HOUSE}{_NO_LETTER_AFTER}(?![\x20.-][0-9])"
#: Proposed spans: numbers in groups; a title or given name with the capitalised words after it; a street word with
#: the capitalised words and the house number beside it.
NUMBER = r"(?<![0-9A-Za-z.+-])\(?[0-9]{2,4}\)?(?:[\x20.-][0-9]{2,4}){2,4}(?![0-9A-Za-z-])"
TITLED = r"\b(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20[A-Z][a-z]+(?:\x20[A-Z][a-z]+)?"
STREET = (
    rf"{_NO_LETTER_BEFORE}(?:(?<![0-9][\x20.-]){_HOUSE}\x20)?(?:{_CAPITALISED}\x20){{1,3}}{_STREET}{_NO_LETTER_AFTER}(?:{_HOUSE_AFTER})?"
    rf"|{_NO_LETTER_BEFORE}{_STREET}(?:(?:\x20{_CAPITALISED}){{1,3}}{_NO_LETTER_AFTER}(?:{_HOUSE_AFTER})?|{_HOUSE_AFTER})")
GIVEN = rf"{_NO_LETTER_BEFORE}(?:{'|'.join(GIVEN_NAMES)})(?:\x20{_CAPITALISED}){{1,2}}{_NO_LETTER_AFTER}"
NAME = f"{TITLED}|{STREET}|{GIVEN}"
#: Whole forms: phone and social security numbers, a title with two names, a given name with a surname, a street with a house number.
STRICT = (
    r"^(?:\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20[A-Z].*\x20[A-Z].*"
    rf"|{GIVEN}|(?=.*\b{_STREET}\b).*[0-9].*)$")
CUES = r"(?i)\b(?:phone|tel|fax|mobile|cell|call|contact|ssn|social\x20security|passport|account|name|dear|signed|patient)\b"
CONTEXT_CHARS = 40
LABELERS = ("strict", "listed", "cued")
#: Pull of the classifier's weights towards 0, in spans, and a bound for its Newton steps, of which it takes a dozen or so.
PULL, MAX_STEPS = 1e-3, 200

_SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def pattern_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern with their character offsets and surroundings, from the left, without overlap."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def add(done: Column, piece: Column) -> Column:
        start = done["end"] + F.length(piece["gap"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(piece["value"])).alias("end"), piece["value"].alias("value"),
            F.right(piece["gap"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct((start + F.length(piece["value"])).alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(pieces, start, add, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether a card number's check digit is right: every second digit from the right counts double."""
    from_right = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.cast("int"))
    doubled = F.transform(from_right, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _when_seen(sign: Column, spans: Column) -> Column:
    return F.when(sign, spans).otherwise(F.array().cast(_SPAN))


def base_spans(text: Column) -> Column:
    """Mail and IP addresses, card numbers that pass their check, and international phone numbers."""
    n_digits = lambda s: F.length(_digits(s["value"]))
    return F.concat(
        _when_seen(F.contains(text, F.lit("@")), pattern_spans(text, "email", EMAIL)),
        _when_seen(text.rlike(IP), F.filter(pattern_spans(text, "ip", IP), lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))),
        _when_seen(text.rlike(CARD), F.filter(
            pattern_spans(text, "card", CARD), lambda s: n_digits(s).between(12, 19) & _passes_luhn(s["value"]))),
        _when_seen(F.contains(text, F.lit("+")), F.filter(
            pattern_spans(text, "phone", PHONE), lambda s: n_digits(s).between(9, 15))),
    )


def proposed_spans(text: Column, base: Column) -> Column:
    """Looser matches that no base span overlaps."""
    found = F.concat(
        _when_seen(text.rlike(NUMBER), pattern_spans(text, "number", NUMBER)),
        _when_seen(text.rlike(NAME), pattern_spans(text, "name", NAME)))
    return F.filter(found, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))


def votes(span: Column) -> list[Column]:
    """What each labeler says about a span: 1 for personal data, else 0."""
    listed = F.arrays_overlap(F.split(F.concat_ws(" ", span["before"], span["value"]), "[^A-Za-z]+"), F.array(*map(F.lit, GAZETTEER)))
    return [v.cast("int") for v in (span["value"].rlike(STRICT), listed, span["before"].rlike(CUES))]


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model over labeler votes: weights, and a bias for each kind of span."""

    weights: tuple[float, ...]
    bias: dict[str, float]

    def probability(self, span: Column) -> Column:
        """How likely a proposed span is personal data."""
        bias = F.lit(0.0)
        for kind, value in self.bias.items():
            bias = F.when(span["kind"] == kind, value).otherwise(bias)
        total = bias
        for weight, vote in zip(self.weights, votes(span)):
            total = total + weight * vote
        return 1 / (1 + F.exp(-total))


def estimate_posteriors(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation over vote patterns and their counts: how likely each pattern is personal data.

    Labelers are taken as independent given the truth. They start as right in
    four of five cases, which also tells the two classes apart.
    """
    size = len(next(iter(patterns), ()))
    prior, hit, slip = 0.3, [0.8] * size, [0.2] * size
    posterior: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for pattern in patterns:
            yes = prior * math.prod(h if v else 1 - h for v, h in zip(pattern, hit))
            no = (1 - prior) * math.prod(s if v else 1 - s for v, s in zip(pattern, slip))
            posterior[pattern] = yes / (yes + no)
        positive = sum(n * posterior[p] for p, n in patterns.items())
        negative = sum(patterns.values()) - positive
        prior = (positive + 1) / (positive + negative + 2)
        hit = [(sum(n * posterior[p] for p, n in patterns.items() if p[i]) + 4) / (positive + 5) for i in range(size)]
        slip = [(sum(n * (1 - posterior[p]) for p, n in patterns.items() if p[i]) + 1) / (negative + 5) for i in range(size)]
    return posterior


def fit_votes(rows: list[tuple[str, tuple[int, ...], int]]) -> SpanClassifier:
    """Fit the classifier to the posteriors of kinds of spans, vote patterns and their counts.

    Newton steps run until the weights stand still, so a rare pattern counts
    however many other spans there are. A very weak pull towards 0 keeps weights
    finite where a labeler's votes decide alone.
    """
    if not rows:
        return SpanClassifier((0.0,) * len(LABELERS), {})
    patterns: dict[tuple[int, ...], int] = {}
    for _, pattern, n in rows:
        patterns[pattern] = patterns.get(pattern, 0) + n
    posterior = estimate_posteriors(patterns)
    kinds = sorted({kind for kind, _, _ in rows})
    given = np.array([[*pattern, *(kind == k for k in kinds)] for kind, pattern, _ in rows], float)
    counts, wanted = np.array([n for _, _, n in rows], float), np.array([posterior[p] for _, p, _ in rows])

    def loss(at: np.ndarray) -> float:
        total = given @ at
        return float(counts @ (np.logaddexp(0, total) - wanted * total) + PULL / 2 * at @ at)

    found = np.zeros(given.shape[1])
    for _ in range(MAX_STEPS):
        guess = 1 / (1 + np.exp(-given @ found))
        slope = given.T @ (counts * (guess - wanted)) + PULL * found
        step = np.linalg.solve((given.T * (counts * guess * (1 - guess))) @ given + PULL * np.eye(len(found)), slope)
        size = 1.0
        while size > 1e-6 and loss(found - size * step) > loss(found):
            size /= 2
        found = found - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return SpanClassifier(tuple(found[:len(LABELERS)].tolist()), dict(zip(kinds, found[len(LABELERS):].tolist())))


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit the classifier on all proposed spans of ``docs``; without any, it follows no labeler."""
    spans = _with_spans(docs).select(F.explode("__proposed").alias("s"))
    counted = spans.select(F.col("s.kind").alias("kind"), *[v.alias(n) for n, v in zip(LABELERS, votes(F.col("s")))])
    return fit_votes([(r["kind"], tuple(r[n] for n in LABELERS), r["count"]) for r in counted.groupBy("kind", *LABELERS).count().collect()])


def _with_spans(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("__base", base_spans(text)).withColumn("__proposed", proposed_spans(text, F.col("__base")))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``personal``: kind, start and end (exclusive, in characters) of all personal data in ``text``.

    Base spans always stay; proposed ones stay when the classifier gives them
    ``threshold`` or more. They are ordered by start. Null texts have none.
    """
    accepted = F.filter("__proposed", lambda s: classifier.probability(s) >= threshold)
    order = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, BASE_KINDS)), s["kind"]).alias("rank"), s["end"], s["kind"])
    ordered = F.array_sort(F.transform(F.concat("__base", accepted), order))
    kept = [c for c in docs.columns if c.lower() != "personal"]
    return _with_spans(docs.select(*kept)).select(
        *kept, F.transform(ordered, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("personal"))


def document_personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with counts and a digest of the spans that fixed patterns find."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("personal", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined("personal").alias("spans"))
