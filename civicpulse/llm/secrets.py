"""Secret scans: fixed patterns, and character Markov models for secrets of unknown form.

Random keys look different from names and words, character by character. Two
Markov models are trained, one on random strings and one on the ordinary words,
numbers, dates, paths and rules of clean texts. A token is a secret when the first explains it clearly better
than the second, measured as a log-likelihood ratio per character.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.staging import sampled
from civicpulse.sources.tables import read_table

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

#: A token that may be a secret: long enough, and not part of a longer run of the same characters.
TOKEN_CHARS = 20
TOKEN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{TOKEN_CHARS},}}")
#: Ordinary strings are whole runs of the same characters, shorter ones too.
ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
#: Rules and table borders, which many samples lack, and how often each counts.
BORDERS, BORDER_COUNT = [*(c * 40 for c in "-=_+/"), "+--------" * 4, "+========" * 4, "-=" * 20], 50
#: Log-likelihood ratio per character from which a token counts as random.
RANDOM_RATIO = 0.7
#: Weight, in pairs, of a character's overall frequency in each row of a model.
BORROWED_PAIRS = 10
SAMPLE_DOCS = 2000
#: Drawn strings of letters and digits among the random ones, since fixed patterns find few forms.
DRAWN_STRINGS = 2000

_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_INDEX = np.full(256, len(_ALPHABET), np.int64)
_INDEX[np.frombuffer(_ALPHABET.encode(), np.uint8)] = np.arange(len(_ALPHABET))
_STATES = len(_ALPHABET) + 1


def _states(text: str) -> np.ndarray:
    return _INDEX[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio of each character pair, random strings against identifiers."""

    ratios: np.ndarray

    def ratio(self, token: str) -> float:
        """Mean log-likelihood ratio per character pair; above 0 speaks for a random string."""
        states = _states(token)
        return float(self.ratios[states[:-1], states[1:]].mean()) if len(states) > 1 else 0.0


def train_secret_model(labelled: list[tuple[str, bool]]) -> SecretModel:
    """Train both Markov models on pairs of a string and whether it is random.

    A character that seldom or never starts a pair borrows from how often the
    second character occurs at all; without any sample of a kind its model is
    uniform. The larger sample is scaled down to the smaller, so both borrow alike.
    """
    counts = np.zeros((2, _STATES, _STATES))
    for text, random in labelled:
        states = _states(text)
        np.add.at(counts[int(random)], (states[:-1], states[1:]), 1)
    totals = counts.sum(axis=(1, 2), keepdims=True)
    if totals.all():
        counts *= totals.min() / totals
    overall = counts.sum(axis=1, keepdims=True) + 1
    counts += BORROWED_PAIRS * overall / overall.sum(axis=2, keepdims=True)
    ordinary, random = np.log(counts / counts.sum(axis=2, keepdims=True))
    return SecretModel(random - ordinary)


def _fixed_spans(text: str) -> list[tuple[int, int, int]]:
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def labelled_strings(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> list[tuple[str, bool]]:
    """Training strings from a random sample of about ``sample_docs`` documents.

    Values that the fixed patterns find are random strings, and so are
    ``DRAWN_STRINGS`` drawn ones; the other documents' words, numbers, dates, paths
    and rules are ordinary, and so are ``BORDERS``. Each distinct string of the
    sample counts once. Strings as long as a secret that look random beside the
    shorter ones are left out, since they may be secrets of unknown form.
    """

    @F.arrow_udf("array<struct<text:string,random:boolean>>")
    def label(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            found = _fixed_spans(text or "")
            secrets = {(m[1] if (m := ASSIGN.fullmatch(text[a:b])) else text[a:b], True) for a, _, b in found}
            words = set() if found else {(w, False) for w in ORDINARY.findall(text or "")}
            rows.append([{"text": t, "random": r} for t, r in sorted(secrets | words)])
        return pa.array(rows, pa.list_(pa.struct({"text": pa.string(), "random": pa.bool_()})))

    strings = sampled(docs.select("text"), sample_docs).select(F.explode(label("text")).alias("s")).select("s.*").distinct()
    draw = Random(1)
    drawn = [("".join(draw.choices(string.ascii_letters + string.digits, k=32)), True) for _ in range(DRAWN_STRINGS)]
    found = sorted((r["text"], r["random"]) for r in strings.collect()) + drawn + [(b, False) for b in BORDERS] * BORDER_COUNT
    first = train_secret_model([(t, random) for t, random in found if random or len(t) < TOKEN_CHARS or t in BORDERS])
    return [(t, random) for t, random in found if random or len(t) < TOKEN_CHARS or first.ratio(t) < RANDOM_RATIO]


def find_secrets(text: str, model: SecretModel) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all secrets; random tokens that a fixed pattern already covers are left out."""
    fixed, found = sorted(_fixed_spans(text)), []
    at = covered = 0
    for m in TOKEN.finditer(text):
        # Both lists are sorted, so one walk finds how far the spans before a token's end reach.
        while at < len(fixed) and fixed[at][0] < m.end():
            covered = max(covered, fixed[at][2])
            at += 1
        if covered <= m.start() and model.ratio(m[0]) >= RANDOM_RATIO:
            found.append((m.start(), 3, m.end()))
    return sorted(fixed + found)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (exclusive, in characters) of each, by start and kind.

    Kinds are ``assign`` (a value given to a password, token or key),
    ``access`` (an access key id), ``hex`` (a long hexadecimal run) and
    ``random`` (found by the Markov models only). Null texts have none.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t or "", model)] for t in texts.to_pylist()],
            pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})))

    kept = [c for c in docs.columns if c.lower() != "secrets"]
    return docs.select(*kept, scan.asNondeterministic()("text").alias("secrets"))


def mask_secrets(docs: DataFrame, model: SecretModel, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; rows and clean texts stay as they are."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            done, parts = 0, []
            for start, _, end in find_secrets(text or "", model):
                if start >= done:
                    parts += [text[done:start], mask]
                done = max(done, end)
            out.append("".join([*parts, text[done:]]) if parts else text)
        return pa.array(out, pa.string())

    return docs.withColumn("text", masked("text"))


def span_list(spans: str, kinds: tuple[str, ...]):
    """``kind:start:end`` of the spans of these kinds, comma-joined."""
    of_kind = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(of_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document, with counts and a digest of those that fixed patterns find."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(docs, train_secret_model(labelled_strings(docs))).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_list("secrets", KINDS[:3]).cast("binary"), 256).alias("base_sha256"),
        span_list("secrets", KINDS).alias("spans"))
