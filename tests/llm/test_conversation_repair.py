"""Conversation repair against a search over all edits, on conversations made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from crawlframe.llm import conversation_repair

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SCHEMA = "conv_id long, turn long, role string, text string, step string"


def faults_of(turns):
    """The first fault of each turn, by the rules in words."""
    seen, found = set(), []
    for _, role, text in turns:
        bare = text.rstrip(SPACE)
        found.append("blank" if not bare.strip(SPACE) else "duplicate" if (role, text) in seen
                     else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns, faults):
    """Least cost, its first edits in ASCII order and the repaired turns, by searching all edits in order of cost."""
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, roles, kept = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, kept
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role[0], (*kept, f"{role}:")))
        if at < len(turns):
            (_, role, text), fault = turns[at], faults[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, kept))
            if fault not in ("blank", "duplicate"):
                late = 5 * (fault == "truncated")
                heapq.heappush(heap, (cost + late, audit + "K", at + 1, roles + (role[:1] or "-"), (*kept, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + late, audit + "R", at + 1, roles + new[0], (*kept, f"{new}:{text}")))


def expected(turns):
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults = faults_of(turns)
    cost, audit, kept = cheapest(turns, faults)
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[:1] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "Because", "", " \t\n", None, "Done. \n", "a\x85", "é."]
    made = {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))]
            for i in range(150)}
    made[-1] = [(0, "system", "Be kind.")]
    made[2**60 + 1] = [(3, "user", "One?"), (4, "assistant", "Two.")]
    return made


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(c, *turn, "x") for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    got = {r[0]: tuple(r[1:]) for r in conversation_repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {c: expected(turns) for c, turns in conversations.items()}


def test_edits_are_rows_with_their_texts(spark):
    rows = [(1, 0, "user", "Why?", ""), (1, 1, "user", "So.", ""), (1, 5, "user", "And?", ""), (None, 1, "user", "A.", "")]
    found = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA)).where("conv_id = 1").orderBy("step").collect()
    assert [(r.edit, r.turn, r.text, r.new_role) for r in found] == [
        ("D", 0, "Why?", None), ("K", 1, "So.", "user"), ("R", 5, "And?", "assistant")]
    assert conversation_repair.repair(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_giant_conversation_spans_batches_and_spills(spark):
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
    try:
        rows = [(7, i, ("user", "assistant")[i % 2], f"{i} " + "long " * (i == 500) * 200_000 + "!", "") for i in range(70_001)]
        (row,) = conversation_repair.repair_report(spark.createDataFrame(rows, SCHEMA), memory_bytes=1000).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert (row.cost, row.audit, row.illegal, row.gaps) == (2, "K" * 70_000 + "D", 0, 0)
