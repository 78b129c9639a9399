"""Benchmark decontamination with one Aho-Corasick automaton.

Test questions and answers are normalised to lower-case words and cut into
windows of consecutive words. All windows go into a single automaton, and each
document is scanned once, whatever the number of test items. Matches are
mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.sources.tables import read_table

WINDOW_WORDS = 13
#: Test texts per automaton, in bytes. A larger benchmark is scanned with one automaton after another.
AUTOMATON_BYTES = 8_000_000
#: Automata that a worker keeps, and thereby the largest benchmark: 128 MB of texts.
AUTOMATA = 16

#: Letters A to Z in lower case; every ASCII byte that is no letter or digit as a space.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_WORD = re.compile(rb"[^ ]+")
_DDL = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"
_TYPE = pa.struct({
    "n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()),
    "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
})


def windows(text: str | None, size: int = WINDOW_WORDS) -> set[str]:
    """The normalised windows of a test text; a shorter text is one window, one without words has none.

    Words are held as the characters of their UTF-8 bytes, with a space on
    both sides, so a match always covers whole words.
    """
    words = (text or "").encode().translate(_NORMAL).split()
    runs = [words[i:i + size] for i in range(max(1, len(words) - size + 1))] if words else []
    return {(b" " + b" ".join(run) + b" ").decode("latin-1") for run in runs}


@lru_cache(maxsize=AUTOMATA)
def _automaton(items: tuple[tuple[str | None, str | None], ...], size: int) -> ahocorasick.Automaton:
    owners: dict[str, set] = {}
    for item_id, text in items:
        for window in windows(text, size):
            owners.setdefault(window, set()).add(item_id)
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(window, (len(window), ids))
    automaton.make_automaton()
    return automaton


def _blocks(items: list[tuple], limit: int) -> list[tuple]:
    blocks, held = [[]], 0
    for item in items:
        length = len(item[1] or "")
        if blocks[-1] and held + length > limit:
            blocks.append([])
            held = 0
        blocks[-1].append(item)
        held += length
    return [tuple(block) for block in blocks if block]


def _spans(raw: bytes, hit: np.ndarray) -> list[dict]:
    """Character offsets of the runs of hit words in the original text."""
    bounds = np.array([m.span() for m in _WORD.finditer(raw.translate(_NORMAL))])
    edges = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    return [{"start": int(chars[bounds[a, 0]]), "end": int(chars[bounds[b - 1, 1]])}
            for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))]


def scanner(items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS, limit: int = AUTOMATON_BYTES):
    """A column function that scans texts for the windows of ``items``, pairs of id and text."""
    blocks = _blocks(sorted(set(items), key=str), limit)

    @F.arrow_udf(_DDL)
    def scan(texts: pa.Array) -> pa.Array:
        raws = [raw or b"" for raw in texts.cast(pa.binary()).to_pylist()]
        found: list[list] = [[] for _ in raws]
        counts = [0] * len(raws)
        for block in blocks or [()]:
            automaton = _automaton(block, size)
            for i, raw in enumerate(raws):
                words = raw.translate(_NORMAL).split()
                counts[i] = len(words)
                if words and len(automaton):
                    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
                    found[i].extend((end - length + 1, end, ids) for end, (length, ids) in automaton.iter(line))
        rows = []
        for raw, n_words, matches in zip(raws, counts, found):
            if not matches:
                rows.append({"n_words": n_words, "n_hit": 0, "items": [], "spans": []})
                continue
            line = b" " + b" ".join(raw.translate(_NORMAL).split()) + b" "
            gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
            steps = np.zeros(n_words + 1, np.int64)
            np.add.at(steps, np.searchsorted(gaps, [m[0] for m in matches]), 1)
            np.add.at(steps, np.searchsorted(gaps, [m[1] for m in matches]), -1)
            hit = np.cumsum(steps[:-1]) > 0
            ids = set().union(*(m[2] for m in matches)) - {None}
            rows.append({"n_words": n_words, "n_hit": int(hit.sum()), "items": sorted(ids), "spans": _spans(raw, hit)})
        return pa.array(rows, _TYPE)

    return scan.asNondeterministic()  # a filter on the result must not run the scan a second time


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the words they share with test items.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a test
    window), ``items`` (ids of the items found, sorted as text), ``spans``
    (character offsets of the hit passages) and ``contaminated`` (a twentieth
    of the words or more are hit). ``benchmark`` has ``item_id`` and ``text``;
    it is the fixed set of test questions, which the driver reads; one of more
    than ``AUTOMATA * AUTOMATON_BYTES`` bytes raises a ValueError. Items with
    a null id still mark words but are not listed. Null texts have no words.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > AUTOMATA * AUTOMATON_BYTES:
        raise ValueError(f"the benchmark has {size:,} bytes of text; pass at most {AUTOMATA * AUTOMATON_BYTES:,} at a time")
    items = [(r[0], r[1]) for r in benchmark.select(F.col("item_id").cast("string"), "text").distinct().collect()]
    added = ("n_words", "n_hit", "items", "spans", "contaminated")
    kept = [c for c in docs.columns if c.lower() not in added]
    return (
        docs.select(*kept, scanner(items)("text").alias("__scan"))
        .select(*kept, *[F.col(f"__scan.{c}") for c in added[:-1]])
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def document_contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document consists of benchmark passages."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return benchmark_hits(docs, read_table(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "spans")
