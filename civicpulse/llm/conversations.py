"""Repair of damaged conversations at the least cost, with the least audit string among equals.

A sound conversation may open with one system turn, followed by pairs of a user
and an assistant turn. Every turn is kept (K), given another role (R) or deleted
(D), and empty turns may be inserted (I). A path through the states of this
grammar is a repair, and its letters are its audit.

The costs of all repairs come from dynamic programming, from the last turn to
the first. Many repairs can cost the same. To find the one whose audit sorts
first, the nodes on optimal paths are ranked by their next audit letter, then by
their next 2, 4, 8 and so on: a rank over twice the length follows from two
ranks, the node's own and that of the node it reaches. The pointers double
likewise, and collect the chosen path in as few steps.

All conversations of a batch are handled at once, so a task runs array
operations, not a loop over conversations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of giving another role, of deleting and inserting, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Conversations are handled together up to about this many turns.
BATCH_TURNS = 50_000

_SPACE = " \t\n\x0b\x0c\r"
_NEVER = 1 << 40
#: States: nothing yet, after a system, a user and an assistant turn. Which follows when a turn is given a role or inserted:
_NEXT = np.array([2, 2, 3, 2])
#: and when a turn is kept, by the first letter of its role (others: system, user, assistant); -1 if it may not stand there.
_KEPT = np.array([[-1, -1, -1, -1], [1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1]])
_INITIALS = {"s": 1, "u": 2, "a": 3}
_ROLES = {2: "user", 3: "assistant"}
#: Audit letters in their sorting order.
_LETTERS = "DIKR"

RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


def _costs(initial: np.ndarray, must_go: np.ndarray, cut: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every node the least cost to the end, and cost and target of its four arcs in the order of ``_LETTERS``.

    A conversation of n turns has n + 1 places of four nodes, from ``first`` on; arcs are given by place.
    """
    places = int((sizes + 1).sum())
    cost = np.full((places, 4), _NEVER, np.int64)
    arcs = np.full((places, 4, 4), _NEVER, np.int64)
    target = np.zeros((places, 4, 4), np.int64)
    states = np.arange(4)
    by_size = np.argsort(sizes, kind="stable")
    for left in range(int(sizes.max(initial=0)) + 1):
        # The places with this many turns to go, in all conversations that are long enough.
        at = (first + sizes - left)[by_size[np.searchsorted(sizes[by_size], left):]]
        if left == 0:
            best = np.tile(np.array([0, _NEVER, _NEVER, 0]), (len(at), 1))
        else:
            after, kept = cost[at + 1], _KEPT[initial[at]]
            stay = np.where(must_go[at], _NEVER, TRUNCATED * cut[at])[:, None]
            arcs[at, :, 0], target[at, :, 0] = DELETE + after, (at[:, None] + 1) * 4 + states
            arcs[at, :, 2] = np.where(kept < 0, _NEVER, stay + np.take_along_axis(after, np.maximum(kept, 0), 1))
            target[at, :, 2] = (at[:, None] + 1) * 4 + np.maximum(kept, 0)
            arcs[at, :, 3], target[at, :, 3] = REROLE + stay + after[:, _NEXT], (at[:, None] + 1) * 4 + _NEXT
            best = arcs[at].min(axis=2)
        for _ in range(2):  # two inserted turns lead through all states worth reaching
            best = np.minimum(best, INSERT + best[:, _NEXT])
        arcs[at, :, 1], target[at, :, 1] = INSERT + best[:, _NEXT], at[:, None] * 4 + _NEXT
        cost[at] = best
    return cost, arcs, target


def _least_paths(cost: np.ndarray, arcs: np.ndarray, target: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes on the path from each start whose letters sort first, in order, and every node's letter."""
    cost, arcs, target = cost.reshape(-1), arcs.reshape(-1, 4), target.reshape(-1, 4)
    nodes = np.arange(len(cost))
    optimal = (arcs == cost[:, None]) & (cost < _NEVER)[:, None]
    ends = ~optimal.any(axis=1)
    letter = np.where(ends, -1, optimal.argmax(axis=1))
    # An end points at itself and ranks before every letter.
    pointers = [np.where(ends, nodes, target[nodes, np.maximum(letter, 0)])]
    rank, steps = letter + 1, (~ends).astype(np.int64)
    while not ends[pointers[-1][starts]].all():
        reached = pointers[-1]
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[reached], return_inverse=True)[1]
        steps = steps + steps[reached]
        pointers.append(reached[reached])
    # Of the optimal arcs, the ranks behind them choose among those with the first letter.
    size = int(rank.max(initial=0)) + 1
    letter = np.where(ends, -1, np.where(optimal, np.arange(4) * size + rank[target], 5 * size).argmin(axis=1))
    on_path = np.zeros(len(nodes), bool)
    on_path[starts] = True
    for reached in pointers:
        on_path[reached[on_path]] = True
    path = np.flatnonzero(on_path & ~ends)
    conversation = np.searchsorted(starts, path, side="right")
    return path[np.lexsort((-steps[path], conversation))], letter


def _repair(turns: pa.Table) -> pa.RecordBatch:
    """One row for each conversation of ``turns``, whose rows are sorted and whole."""
    ids, numbers = turns.column("conv_id").combine_chunks(), turns.column("turn").to_pylist()
    roles = [role or "" for role in turns.column("role").to_pylist()]
    texts = [text or "" for text in turns.column("text").to_pylist()]
    keys = ids.to_pylist()
    opens = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
    sizes = np.diff([*opens, len(keys)])
    first = np.array(opens) + np.arange(len(opens))
    places = len(keys) + len(opens)
    initial, must_go, cut = np.zeros(places, np.int64), np.zeros(places, bool), np.zeros(places, bool)
    reports = []
    for opened, size, place in zip(opens, sizes.tolist(), first.tolist()):
        seen, counts, illegal = set(), [0, 0, 0], 0
        for i in range(opened, opened + size):
            text, at = texts[i].strip(_SPACE), place + i - opened
            fault = 0 if not text else 1 if (roles[i], texts[i]) in seen else 2 if text[-1] not in ".!?" else None
            seen.add((roles[i], texts[i]))
            if fault is not None:
                counts[fault] += 1
            must_go[at], cut[at], initial[at] = fault in (0, 1), fault == 2, _INITIALS.get(roles[i][:1], 0)
            illegal += i > opened and roles[i - 1][:1] + roles[i][:1] not in ("su", "ua", "au")
        known = {n for n in numbers[opened:opened + size] if n is not None}
        reports.append((max(known) - min(known) + 1 - len(known) if known else 0, *counts, illegal))
    cost, arcs, target = _costs(initial, must_go, cut, first, sizes)
    path, letters = _least_paths(cost, arcs, target, first * 4)
    audits: list[list[str]] = [[] for _ in opens]
    repaired: list[list[dict[str, str]]] = [[] for _ in opens]
    owners = np.searchsorted(first, path // 4, side="right") - 1
    for node, letter, owner in zip(path.tolist(), letters[path].tolist(), owners.tolist()):
        audits[owner].append(_LETTERS[letter])
        if letter:
            i = node // 4 - owner
            repaired[owner].append({
                "role": roles[i] if letter == 2 else _ROLES[int(_NEXT[node % 4])], "text": "" if letter == 1 else texts[i]})
    columns = [pa.array(column, pa.int64()) for column in zip(*reports)]
    made = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(opens)), *columns, pa.array(cost[first, 0]), pa.array(list(map("".join, audits))), pa.array(repaired, made)],
        ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (with ``turn``, ``role`` and ``text``): its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers. Each turn counts for its first fault:
    ``blank``, ``duplicate`` (role and text seen before) or ``truncated`` (no
    full stop, exclamation or question mark at the end). ``illegal`` counts
    neighbours whose roles may not follow each other. ``cost``, ``audit`` and
    ``repaired`` describe the cheapest repair, and among equals the one whose
    audit sorts first. An empty list of turns is a sound conversation.

    Turns are taken by number, null first, and those with the same number by
    role and text. Null roles and texts count as empty, and null ``conv_id`` as
    a conversation of its own. Other columns are ignored. An empty table gives
    no rows.

    A conversation is one row of the result, with all its turns, so one task
    handles it and holds it in memory; conversations are spread over the tasks.
    """
    by_turn = (
        turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
        .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            keys = batch.column("conv_id").to_pylist()
            last = next((i for i in range(len(keys) - 1, 0, -1) if keys[i] != keys[i - 1]), 0)
            opens_new = bool(keys and waiting) and waiting[-1].column("conv_id")[-1].as_py() != keys[0]
            if rows + last >= BATCH_TURNS and (last or opens_new):
                yield _repair(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting, rows, batch = [], 0, batch.slice(last)
            if batch.num_rows:
                waiting.append(batch)
                rows += batch.num_rows
        if waiting:
            yield _repair(pa.Table.from_batches(waiting))

    kind = turns.schema["conv_id"].dataType.simpleString()
    return by_turn.mapInArrow(repair, f"conv_id {kind}, {RESULT}")
