"""Repair of conversations against a search over all edits, on made-up chat turns."""

import hashlib
import heapq
import random
import re

import pytest

from driftwood.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, place string, letter string"
BLANK = re.compile(r"[^\x20\x09-\x0D]")


def cheapest(rows):
    """Uniform-cost search over (turns read, repaired initials so far); the first goal is cheapest and least."""
    queue, seen = [(0, "", 0, "", [])], set()
    while queue:
        cost, audit, at, state, out = heapq.heappop(queue)
        if at == len(rows) and state in ("", "a"):
            return cost, audit, out
        if (at, state) in seen:
            continue
        seen.add((at, state))
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        name = {"u": "user", "a": "assistant"}[following[-1]]
        heapq.heappush(queue, (cost + 2, audit + "I", at, following[-1], [*out, f"{name}:"]))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, state, out))
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                heapq.heappush(queue, (more + 2, audit + "R", at + 1, following[-1], [*out, f"{name}:{text}"]))
                if role[:1] and role[:1] in following:
                    heapq.heappush(queue, (more, audit + "K", at + 1, role[:1], [*out, f"{role}:{text}"]))
    raise AssertionError("no repair")


def expected(rows):
    out = []
    for conv in {r[0] for r in rows}:
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        faults, seen = [], set()
        for _, role, text in own:
            words = BLANK.findall(text)
            faults.append("blank" if not words else "duplicate" if (role, text) in seen else
                          "truncated" if words[-1] not in ".!?" else None)
            seen.add((role, text))
        turns = {t for t, _, _ in own if t is not None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        cost, audit, lines = cheapest([(r, x, f) for (_, r, x), f in zip(own, faults)])
        out.append((conv, max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                    illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    """Made-up turns with every kind of damage, nulls and unknown roles among them."""
    rng = random.Random(3)
    texts = ["Hello there.", "Why?", "It stops in the", "Fine!\n", "", " \t", None, "Schön, né.", "a\nb.", "Yes."]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None, "User"]
    out = []
    for conv in range(250):
        for turn in range(rng.randint(1, 9)):
            if rng.random() < 0.6:
                row = (conv, turn, "system" if turn == 0 and conv % 3 == 0 else ["user", "assistant"][turn % 2], f"Line {turn}.")
            else:
                row = (conv, rng.choice([None, turn, turn]), rng.choice(roles), rng.choice(texts))
            out += [row] * rng.choice([1, 1, 1, 2])
    out += [(None, 0, "user", "Who?"), (None, 1, "assistant", "Me."), (999, None, None, None)]
    return out + [(1000, k, ["user", "assistant"][k % 2], f"Turn {k}.") for k in range(3001) if k != 77]


def test_repairs_equal_search_over_all_edits(spark, rows):
    table = spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA).repartition(4)
    got = sorted(map(tuple, dialogues.repair_conversations(table).collect()), key=repr)
    assert got == expected(rows)


def test_empty_table(spark):
    assert dialogues.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
