"""Conversation repair against a search through all repairs. The chat turns are made up for the tests."""

from __future__ import annotations

import random
from functools import cache

from civicpulse.llm import conversations

WHITE = " \t\n\x0b\x0c\r"


def plain_repair(turns):
    """The faults and the cheapest repair of turns given in order."""
    faults, seen = [], set()
    for role, text in turns:
        body = text.strip(WHITE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    def allowed(before, role):
        return {"": role in "su", "s": role == "u", "u": role == "a", "a": role == "u"}[before] if role else False

    @cache
    def best(i, before, inserts):
        options = [(0, "", ())] if i == len(turns) and before in ("", "a") else []
        if i < len(turns):
            role, text = turns[i]
            cost, audit, rest = best(i + 1, before, 2)
            options.append((cost + 2, "D" + audit, rest))
            if faults[i] not in ("blank", "duplicate"):
                for letter, price, given in [("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")]:
                    if allowed(before, given[:1]):
                        cost, audit, rest = best(i + 1, given[0], 2)
                        options.append((cost + price + 5 * (faults[i] == "truncated"), letter + audit, ((given, text), *rest)))
        for given in ("user", "assistant"):
            if inserts and allowed(before, given[0]):
                cost, audit, rest = best(i, given[0], inserts - 1)
                options.append((cost + 5, "I" + audit, ((given, ""), *rest)))
        return min(options, key=lambda o: o[:2]) if options else (10**9, "", ())

    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return [*(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), *best(0, "", 2)]


def test_repairs_equal_a_full_search(spark, monkeypatch):
    rng = random.Random(8)
    rows, expected = [], {}
    for conv_id in range(400):
        turns = sorted(
            (turn, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(["Yes.", "No!", "a b", "", " \n", "x? ", "Ça."]))
            for turn in rng.sample(range(15), rng.randint(1, 9)))
        rows += [(conv_id, *t, "old") for t in turns]
        numbers = [t[0] for t in turns]
        expected[conv_id] = [max(numbers) - min(numbers) + 1 - len(numbers), *plain_repair([t[1:] for t in turns])]
    rng.shuffle(rows)
    monkeypatch.setattr(conversations, "BATCH_TURNS", 100)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = conversations.repair_conversations(table).collect()
    assert len(found) == 400
    for row in found:
        given = [*row[1:8], tuple(map(tuple, row["repaired"]))]
        assert given == expected[row["conv_id"]], row


def test_nulls_repeated_rows_and_long_conversations(spark):
    schema = "conv_id long, turn int, role string, text string"
    odd = [(None, 1, "user", "Hi."), (None, None, "system", "Be kind."), (None, 4, "assistant", "Hello."), (3, 1, None, None), (3, 1, None, None)]
    long = [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30_000)]
    found = {r["conv_id"]: r for r in conversations.repair_conversations(spark.createDataFrame(odd + long, schema)).collect()}
    assert found[None]["audit"] == "KKK" and found[None]["gaps"] == 2 and found[None]["cost"] == 0
    assert found[3]["audit"] == "DD" and found[3]["blank"] == 2 and found[3]["repaired"] == [] and found[3]["gaps"] == 0
    assert found[9]["audit"] == "K" * 30_000 and found[9]["cost"] == 0
    assert conversations.repair_conversations(spark.createDataFrame([], schema)).count() == 0
