"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is a system turn, or none, and then user and assistant
turns in alternation, ending with the assistant. Turns that are blank, repeated or
cut off are faults. The cheapest edits come from a dynamic programme with four
states (what the last kept turn was). Rows are dealt by conversation and sorted,
so a task streams them and holds only four costs: first every conversation's turns from last to first,
without their texts, which leaves one byte a turn saying the best edit from each state; then
from first to last, with texts, following those bytes. The bytes of a giant conversation go to a
scratch file of the task that vanishes with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.session import ship_package

#: States of a repaired conversation: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after one more user or assistant turn, whichever has to come next.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Delete, insert, keep and change the role, in ASCII order: of equally cheap edits the first is taken.
EDITS = "DIKR"
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
#: What a turn costs that is cut off and stays.
TRUNCATED_COST = 5
#: The costs still to come after the last turn: the open question or the lone system turn needs inserted turns.
END = (0, 10, 5, 0)
#: Bytes of best edits that a task holds in memory.
MEMORY_BYTES = 32 << 20
_CHUNK = 1 << 16

BLANK = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
STEPS = ("conv_id string, step long, edit string, turn string, role string, text string, fault string, "
         "new_role string, cost long")
REPORT = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def find_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault`` (blank, duplicate, truncated or null) and ``place``, the turn's number within its conversation.

    Turns follow one another by ``turn``, nulls first, then role and text.
    """
    first = F.col("turn").asc_nulls_first()
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(first)
    whole = Window.partitionBy("conv_id").orderBy(first, "role", "text", "copy")
    fault = (F.when(~F.col("text").rlike(BLANK), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(ENDED), "truncated"))
    return (turns.repartition("conv_id").withColumn("copy", F.row_number().over(alike))
            .withColumn("place", F.row_number().over(whole).cast("long")).withColumn("fault", fault))


@lru_cache(1 << 16)
def best_edits(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """The least cost from each state before a turn, given those after it, and the best edits as two bits a state."""
    late = TRUNCATED_COST if fault == "truncated" else 0
    choices = []
    for state, then in enumerate(NEXT):
        found = {"D": COSTS["D"] + after[state]}
        if fault not in ("blank", "duplicate"):
            found["R"] = COSTS["R"] + late + after[then]
            if initial == "s" and state == START:
                found["K"] = late + after[SYSTEM]
            elif initial == ROLES[then][0]:
                found["K"] = late + after[then]
        choices.append(found)
    costs = [min(found.values()) for found in choices]
    for _ in range(2):  # two inserted turns lead back to the same state, so more never pay
        costs = [min(cost, COSTS["I"] + costs[then]) for cost, then in zip(costs, NEXT)]
    packed = 0
    for state, found in enumerate(choices):
        found["I"] = COSTS["I"] + costs[NEXT[state]]
        packed |= EDITS.index(min(found, key=lambda e: (found[e], e))) << 2 * state
    return tuple(costs), packed


def _backwards(store, size: int) -> Iterator[int]:
    """The first ``size`` bytes of a file, last byte first."""
    while size:
        start = max(0, size - _CHUNK)
        store.seek(start)
        yield from reversed(store.read(size - start))
        size = start


def _steps(batches: Iterator[pd.DataFrame], memory_bytes: int) -> Iterator[pd.DataFrame]:
    """Edits of all conversations: each comes as its turns without texts, last first, and then with texts, first first."""
    columns = [c.split()[0] for c in STEPS.split(", ")]
    with SpooledTemporaryFile(memory_bytes) as store:
        ahead, turns, left, state, step, edits = END, 0, 0, START, 0, iter(())
        for batch in batches:
            out = []

            def add(conv, edit, turn=None, role=None, text=None, fault=None, new_role=None):
                nonlocal step
                cost = COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
                out.append((conv, step, edit, turn, role, text, fault, new_role, cost))
                step += 1

            for conv, replay, turn, role, text, fault in batch[
                    ["conv_id", "replay", "turn", "role", "text", "fault"]].itertuples(index=False, name=None):
                if not replay:
                    if not turns:
                        store.seek(0)
                    ahead, packed = best_edits(ahead, role[:1], fault or None)
                    least = min(ahead)
                    ahead = tuple(cost - least for cost in ahead)  # only differences matter for the edits
                    store.write(bytes([packed]))
                    turns += 1
                    continue
                if turns:  # the first turn with its text
                    edits, left, turns, state, step, ahead = _backwards(store, turns), turns, 0, START, 0, END
                packed = next(edits)
                while (edit := EDITS[packed >> 2 * state & 3]) == "I":
                    state = NEXT[state]
                    add(conv, "I", text="", new_role=ROLES[state])
                new_role = None
                if edit != "D":
                    state = SYSTEM if edit == "K" and state == START and role[:1] == "s" else NEXT[state]
                    new_role = role if edit == "K" else ROLES[state]
                add(conv, edit, turn, role, text, fault or None, new_role)
                left -= 1
                while not left and state in (SYSTEM, USER):
                    state = NEXT[state]
                    add(conv, "I", text="", new_role=ROLES[state])
            yield pd.DataFrame(out, columns=columns)


def _edited(turns: DataFrame, memory_bytes: int) -> DataFrame:
    ship_package(turns.sparkSession)
    rows = find_faults(turns.select(
        F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    turn = F.col("turn").cast("string")
    ahead = F.struct(F.lit(False).alias("replay"), (-F.col("place")).alias("at"), F.lit(None).cast("string").alias("turn"),
                     F.left("role", F.lit(1)).alias("role"), F.lit(None).cast("string").alias("text"), "fault")
    replay = F.struct(F.lit(True).alias("replay"), F.col("place").alias("at"), turn.alias("turn"), "role", "text", "fault")
    return (rows.select("conv_id", F.inline(F.array(ahead, replay)))
            .sortWithinPartitions("conv_id", "replay", "at")
            .mapInPandas(lambda batches: _steps(batches, memory_bytes), STEPS))


def repair(turns: DataFrame, memory_bytes: int = MEMORY_BYTES) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row per edit in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. ``edit`` is K (keep), R (change the role to
    ``new_role``), D (delete; ``new_role`` is null) or I (insert an empty turn; ``turn`` and ``role`` are null).
    The repaired conversation is the rows with a ``new_role``, by ``step``. Of equally cheap
    edits those come first whose letters sort first.

    Null roles and texts count as empty, turns without a number come first, and equal numbers are
    ordered by role and text. Rows without a ``conv_id`` form one conversation. An empty table gives no rows. A
    conversation of any length is one task's work, streamed; a text is held while its row passes, and one byte for each
    turn, on disk beyond ``memory_bytes``.
    """
    kind = {c: turns.schema[c].dataType for c in ("conv_id", "turn")}
    return _edited(turns, memory_bytes).withColumns({c: F.col(c).cast(t) for c, t in kind.items()})


class _Report:
    """Running figures of one conversation."""

    def __init__(self, conv):
        self.conv, self.faults, self.letters = conv, {"blank": 0, "duplicate": 0, "truncated": 0}, []
        self.first = self.last = self.role = None
        self.numbers = self.illegal = self.cost = 0
        self.digest = hashlib.sha256()
        self.kept = False

    def add(self, edit, turn, role, text, fault, new_role, cost):
        self.letters.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first, self.last = turn if self.first is None else self.first, turn
                self.numbers += 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
            self.role = role[:1]
        if new_role is not None:
            self.digest.update((("\n" if self.kept else "") + f"{new_role}:{text}").encode())
            self.kept = True

    def row(self):
        gaps = int(self.last) - int(self.first) + 1 - self.numbers if self.numbers else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest())


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns, now = [c.split()[0] for c in REPORT.split(", ")], None
    for batch in batches:
        done = []
        for conv, step, *values in batch.itertuples(index=False, name=None):
            if step == 0:
                done += [] if now is None else [now.row()]
                now = _Report(conv)
            now.add(*values)
        yield pd.DataFrame(done, columns=columns)
    if now is not None:
        yield pd.DataFrame([now.row()], columns=columns)


def repair_report(turns: DataFrame, memory_bytes: int = MEMORY_BYTES) -> DataFrame:
    """Faults, cost and edits of every conversation in one row each.

    ``gaps`` counts the numbers missing between the least and the greatest ``turn``; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault; ``illegal`` counts neighbouring
    turns whose roles may not follow one another; ``audit`` strings the edits together and ``repaired_sha256`` is the digest
    of the repaired ``role:text`` lines. Odd rows are treated as in ``repair``.
    """
    edits = _edited(turns, memory_bytes).select("conv_id", "step", "edit", "turn", "role", "text", "fault", "new_role", "cost")
    return (edits.mapInPandas(_reports, REPORT)  # the edits of a conversation come together and in order
            .withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType)))
