"""Near-duplicates by word shingles against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from civicpulse.llm import shingle_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def plain_groups(docs, size=4):
    sets = {}
    for doc_id, text in docs:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    groups = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and groups[a] != groups[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((groups[a], groups[b]))
                groups = {d: low if g == high else g for d, g in groups.items()}
    return {doc_id: (len(sets[doc_id]), groups[doc_id]) for doc_id in sets}


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def found_groups(docs, **options):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_duplicates.shingle_duplicate_groups(docs, 4, **options).collect()}


@pytest.mark.parametrize("block", [2_000_000, 3_000])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_duplicates, "BLOCK_SHINGLES", block)
    rng = random.Random(6)
    origins = [[f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 4, 6, 40, 150, 600]))] for _ in range(40)]
    texts = [changed(rng, words, rng.randint(0, max(1, len(words) // 25))) for words in origins for _ in range(6)]
    # A large group around one origin, some of it in reach of other copies only.
    hot = [f"hot{i}" for i in range(120)]
    texts += [changed(rng, hot, rng.randint(0, 6)) for _ in range(150)] + [" ".join(hot)] * 30
    texts += [None, "", "  ", "one", "One", "one\ttwo"]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(*d, "old") for d in docs], SCHEMA).repartition(4)
    assert found_groups(table) == plain_groups(docs)


def test_null_and_repeated_ids_and_an_empty_table(spark):
    rows = [(None, "a b c d e"), (4, "A b c d e"), (4, "a b c d e"), (None, None), (9, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = shingle_duplicates.shingle_duplicate_groups(table, 4).collect()
    assert sorted((r["n_shingles"], r["component_id"]) for r in found if r["component_id"]) == [(0, 9), (2, 4), (2, 4), (2, 4)]
    assert len(found) == 5
    assert shingle_duplicates.shingle_duplicate_groups(table.limit(0)).count() == 0


def test_estimates_lie_near_the_similarity():
    rng = np.random.default_rng(1)
    for size in (5, 60, 2000, 100_000):
        common = rng.integers(0, 1 << 63, size, np.uint64)
        sides = [np.unique(np.r_[common, rng.integers(0, 1 << 63, size // 5, np.uint64)]) << np.uint64(1) for _ in range(2)]
        signed = shingle_duplicates.registers(np.concatenate(sides), np.cumsum([0, *map(len, sides)]))
        estimate = shingle_duplicates.estimated_similarity(np.mean(signed[0] == signed[1]), *map(len, sides))
        assert abs(estimate - size / (size + 2 * (size // 5))) < 0.15
