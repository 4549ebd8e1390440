import hashlib
import random
from collections import Counter, defaultdict

import pytest

from loom.llm import conversation_repair
from loom.llm.conversation_repair import repair, repair_report

FOLLOWER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, start string"


def cheapest(rows):
    """Cost, edits and turns of the cheapest repair, by keeping the best way to each state after every turn."""
    def keep(ways, state, way):
        if state not in ways or way[:2] < ways[state][:2]:
            ways[state] = way

    def with_inserted(ways):
        ways = dict(ways)
        for _ in range(3):
            for state, (cost, edits, out) in list(ways.items()):
                keep(ways, FOLLOWER[state], (cost + 2, edits + "I", (*out, (NAMES[FOLLOWER[state]], ""))))
        return ways

    ways = {"": (0, "", ())}
    for role, text, fault in rows:
        after = {}
        for state, (cost, edits, out) in with_inserted(ways).items():
            keep(after, state, (cost + 3, edits + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            extra, to = int(fault == "truncated"), role[:1]
            if to and to in {"": "su", "s": "u", "u": "a", "a": "u"}[state]:
                keep(after, to, (cost + extra, edits + "K", (*out, (role, text))))
            keep(after, FOLLOWER[state], (cost + 2 + extra, edits + "R", (*out, (NAMES[FOLLOWER[state]], text))))
        ways = after
    ways = with_inserted(ways)
    return min(ways[state] for state in ("", "a") if state in ways)


def report_by_hand(turns):
    conversations = defaultdict(list)
    for conv, turn, role, text in turns:
        conversations[conv].append((turn, " " if role is None else role, " " if text is None else text))
    for conv, rows in conversations.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        seen, faults = set(), []
        for _, role, text in rows:
            end = text.strip(" \t\n\v\f\r")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
            seen.add((role, text))
        n = Counter(faults)
        numbers = {t for t, *_ in rows if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        cost, edits, out = cheapest([(role, text, fault) for (_, role, text), fault in zip(rows, faults)])
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        yield conv, gaps, n["blank"], n["duplicate"], n["truncated"], illegal, cost, edits, digest


@pytest.mark.parametrize("segment_bits", [1, 12])
def test_repairs_are_the_cheapest_and_first_in_order(spark, monkeypatch, segment_bits):
    monkeypatch.setattr(conversation_repair, "SEGMENT_BITS", segment_bits)
    rng = random.Random(4)
    # These turns are made up for the test.
    roles = ["user"] * 6 + ["assistant"] * 6 + ["system", "tool", "", None]
    texts = ["Yes.", "No!\n", "Why", "Well?  ", " ", "", None, "é.", "cut off ", "One. Two"]
    turns = [(conv, rng.choice([*range(size), None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Text {rng.random()}.")
             for conv, size in [*((i, 1 + i % 12) for i in range(250)), (1000, 300), (None, 9)] for _ in range(size)]
    turns += [(2000, 1, "user", "Again.")] * 40 + [(2000, 2, "assistant", "Good.")]
    rows = spark.createDataFrame([(*t, "x") for t in turns], SCHEMA)
    extra = spark.createDataFrame([(3000, 1, "user", "Gone.", "x")], SCHEMA)
    found = {tuple(r) for r in repair_report(rows, rows.union(extra)).collect()}
    lost = (3000, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {lost, *report_by_hand(turns)}


def test_no_turns_and_repaired_rows(spark):
    report, repaired = repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and repaired.count() == 0
    _, repaired = repair(spark.createDataFrame([(1, 1, "user", "Hi.", "x"), (1, 2, "user", "Hello.", "x")], SCHEMA))
    rows = repaired.orderBy("start", "place").collect()
    assert [(r.role, r.text, r.edit) for r in rows] == [("user", "Hi.", "K"), ("assistant", "Hello.", "R")]
