"""Ranked search against plain scoring of every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from civicpulse.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, best):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) if c[t])
            scored.append((-score, doc_id))
        rows += [(item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scored)[:best]) if s]
    return sorted(rows)


def test_ranking_equals_plain_scoring(spark, monkeypatch):
    rng = random.Random(4)
    words = ["Éa", "straße", "x9", "AN", "an", *("w%d" % i for i in range(60))]
    docs = [(i, rng.choice([" ", "-", " ", ". "]).join(rng.choices(words, range(1, 66), k=rng.randint(0, 40)))) for i in range(700)]
    docs += [(700 + i, "w3 w4 w5") for i in range(60)] + [(900, None), (901, ""), (902, "., !"), (903, "w7 " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(12)]
    items += [(50, "w3 W4 w3"), (51, None), (52, ""), (53, "unseen"), (54, "unseen w5")]
    table = spark.createDataFrame([(*row, "old") for row in docs], "doc_id long, text string, score string").repartition(5)
    asked = spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, rank int")
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 40)  # several passes over the documents
    monkeypatch.setattr(ranked_search, "STEP_CELLS", 64)
    found = ranked_search.rank_documents(table, asked, best=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 20)


def test_repeated_and_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "one two"), (5, "one two"), (6, "three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (1, "three"), (None, "two")], "item_id long, text string")
    found = ranked_search.rank_documents(docs, items).groupBy("item_id").count().collect()
    assert sorted((r[0] or 0, r[1]) for r in found) == [(0, 3), (1, 4)]
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_treap_finds_the_best_columns():
    rng = np.random.default_rng(2)
    for n_rows, n_columns in ((1, 1), (1, 90), (40, 3), (33, 200)):
        grid = rng.integers(0, 30, (n_rows, n_columns)) * (rng.random((n_rows, n_columns)) < 0.3)
        rows, columns = np.nonzero(grid)
        if not len(rows):
            grid[0, 0], rows, columns = 3, np.array([0]), np.array([0])
        treap = ranked_search.K2Treap(rows, columns, grid[rows, columns], n_rows, n_columns)
        asked, weights = np.arange(0, n_rows, 3), rng.integers(0, 9, len(range(0, n_rows, 3)))
        totals = weights @ grid[asked]
        expected = [(c, totals[c]) for c in np.lexsort((np.arange(n_columns), -totals)) if totals[c] > 0][:10]
        assert list(zip(*treap.best(asked, weights, 10))) == expected
