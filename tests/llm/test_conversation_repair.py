"""Repairs of made-up conversations equal an exhaustive search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from earmark.llm.conversation_repair import repair_conversations
from earmark.llm.sequence_grammar import FIRST_RULE, Repairs, learn_rules, replaced

SCHEMA = "conv_id long, turn long, role string, text string, audit string, copy int, digest string"


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The least (cost, audit) by search from the smallest on; turns are (role, text, fault)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, out = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(out)
        follows = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        name = {"u": "user", "a": "assistant"}[follows]
        heapq.heappush(heap, (cost + 5, audit + "I", at, follows, (*out, (name, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, follows, (*out, (name, text))))
                if role[:1] == follows or role[:1] == "s" and last == "":
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[0], (*out, (role, text))))
    raise AssertionError


def plain(rows: list[tuple]) -> tuple:
    rows = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), hashlib.sha256(r[2].encode()).digest()))
    turns, seen = [], set()
    for _, role, text in rows:
        inked = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = "blank" if not inked else "duplicate" if (role, text) in seen else "truncated" if inked[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {turn for turn, *_ in rows if turn is not None}
    faults = [f for *_, f in turns]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, out = cheapest(turns)
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, digest


def made_up_conversations() -> dict[int | None, list[tuple]]:
    """Chats invented for this test, with lost, repeated, cut and mislabelled turns."""
    rng = random.Random(7)
    conversations: dict[int | None, list[tuple]] = {}
    for conv in range(150):
        rows = []
        for turn in range(rng.choice([1, 2, 3, 5, 8, 12])):
            role = rng.choice(["system", "user", "assistant", "tool", "", None]) if rng.random() < 0.3 else ("assistant" if turn % 2 else "user")
            text = rng.choice(["Hello.", "What?", "no end", " \n", "", None, "é!\t", f"Turn {turn}.", f"Said {rng.random()}."])
            rows += [(None if rng.random() < 0.05 else turn, role, text)] * rng.choice([1, 1, 1, 2])
            if rng.random() < 0.1:
                rows.pop()
        if rows:
            conversations[conv] = rows
    conversations[900] = [(i, "assistant" if i % 2 else "user", f"Long talk {i}.") for i in range(3000)]
    conversations[None] = [(0, "user", "Whose?"), (1, "assistant", "Nobody's.")]
    return conversations


def test_equals_exhaustive_search(spark):
    conversations = made_up_conversations()
    rows = [(conv, *row, "x", 1, "y") for conv, turns in conversations.items() for row in turns]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(docs).collect()}
    conversations[900] = sorted(conversations[900])
    assert found == {conv: plain(turns) for conv, turns in conversations.items()}


def test_rules_change_no_repair(spark):
    rng = random.Random(2)
    sequences = ["".join(rng.choices("AEIBMDH", weights=[1, 9, 9, 1, 1, 1, 1], k=rng.randint(0, 40))) for _ in range(80)]
    frame = spark.createDataFrame([(s, s) for s in sequences], "sequence string, plain string")
    rules = learn_rules(frame, rounds=3, rules_a_round=5)
    coded = replaced(frame, rules).collect()
    assert rules and any(ord(c) >= FIRST_RULE for row in coded for c in row.sequence)
    repairs = Repairs(rules)
    assert all(repairs.cheapest(row.sequence) == repairs.cheapest(row.plain) for row in coded)


def test_empty_table_has_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
