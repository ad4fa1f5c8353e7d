"""Repair of chat transcripts whose messages are damaged or out of turn.

A repaired transcript alternates between user and assistant, starting with a user
and ending with an assistant; a system message may come first. The cheapest edits that
lead there are found with the Viterbi algorithm over four states: nothing kept yet, or the
last message is from the system, the user or the assistant.

Transcripts can be long, so the edits are not kept until the end. Every edit is a node of
a tree that points back to the edit before it and counts what follows it. As soon as the
best paths of all states share their first edits, these are settled: they are given out and
forgotten. Where two paths cost the same, their whole unsettled parts are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
# Who speaks next after each state, and the state after each initial of a role.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Messages to insert at the end of a transcript that stops in a state.
MISSING = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}
# What it costs at most to go on from the second state as one could from the first.
DETOUR = {
    START: {SYSTEM: 6, USER: 7, ASSISTANT: 4},
    SYSTEM: {START: 0, USER: 3, ASSISTANT: 0},
    USER: {START: 3, SYSTEM: 3, ASSISTANT: 3},
    ASSISTANT: {START: 0, SYSTEM: 6, USER: 3},
}
LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"


def _moves(initial: str, removed: bool, truncated: bool) -> dict[int, list[tuple[int, str, tuple, int]]]:
    """By state: the ways to deal with one message, as (cost, edits, roles given by them, next state)."""
    moves = {}
    for state in NEXT:
        best = {state: (COST[DELETE], DELETE, (None,))}
        for inserted in range(0 if removed else 3):
            roles, at = [], state
            for _ in range(inserted):
                at = NEXT[at]
                roles.append(ROLES[at])
            cost = inserted * COST[INSERT] + (TRUNCATED_COST if truncated else 0)
            ways = [(cost + COST[REROLE], INSERT * inserted + REROLE, (*roles, ROLES[NEXT[at]]), NEXT[at])]
            kept = STATES.get(initial)
            if kept == NEXT[at] or (kept == SYSTEM and at == START):
                ways.append((cost + COST[KEEP], INSERT * inserted + KEEP, (*roles, None), kept))
            for *way, to in ways:
                best[to] = min(best.get(to, tuple(way)), tuple(way), key=itemgetter(0, 1))
        moves[state] = [(*way, to) for to, way in best.items()]
    return moves


MOVES = {(initial, removed, truncated): _moves(initial, removed, truncated)
         for initial in ("s", "u", "a", "") for removed in (False, True) for truncated in (False, True)}


class _Edit:
    """One edit, the edit before it, and how many edits and states refer to it."""

    __slots__ = ("before", "kind", "role", "message", "followers")

    def __init__(self, before: _Edit | None, kind: str, role: str | None, message: tuple | None):
        self.before, self.kind, self.role, self.message, self.followers = before, kind, role, message, 0
        if before is not None:
            before.followers += 1


class Repair:
    """The cheapest repair of one transcript, fed message by message."""

    def __init__(self) -> None:
        self.settled = _Edit(None, "", None, None)
        self.settled.followers = 1
        self.best = {START: (0, self.settled)}

    def _unsettled(self, edit: _Edit) -> list[_Edit]:
        path = []
        while edit is not self.settled:
            path.append(edit)
            edit = edit.before
        return path[::-1]

    def _text(self, edit: _Edit, more: str) -> str:
        return "".join(e.kind for e in self._unsettled(edit)) + more

    def _advance(self, found: dict[int, tuple[int, _Edit, str, tuple]], message: tuple | None) -> None:
        old = [edit for _, edit in self.best.values()]
        self.best = {}
        for state, (cost, edit, kinds, roles) in found.items():
            for kind, role in zip(kinds, roles, strict=True):
                edit = _Edit(edit, kind, role, None if kind == INSERT else message)
            edit.followers += 1
            self.best[state] = cost, edit
        for edit in old:
            edit.followers -= 1
            while not edit.followers:
                edit = edit.before
                edit.followers -= 1

    def _settle(self) -> Iterator[_Edit]:
        """Give out the edits that all remaining paths share."""
        ends = {id(edit) for _, edit in self.best.values()}
        if self.settled.followers > 1 or id(self.settled) in ends:
            return
        for edit in self._unsettled(next(iter(self.best.values()))[1]):
            edit.before, self.settled = None, edit
            yield edit
            if edit.followers > 1 or id(edit) in ends:
                return

    def add(self, message: tuple, initial: str, removed: bool, truncated: bool) -> Iterator[_Edit]:
        """Take in a message; returns the edits that are settled by now."""
        moves = MOVES[initial if initial in STATES else "", removed, truncated]
        found = {}
        for state, (cost, edit) in self.best.items():
            for extra, kinds, roles, to in moves[state]:
                rival, total = found.get(to), cost + extra
                if rival is None or total < rival[0] or (
                        total == rival[0] and self._text(edit, kinds) < self._text(rival[1], rival[2])):
                    found[to] = total, edit, kinds, roles
        # A path is given up when another one can do whatever it may do later, for less.
        found = {a: way for a, way in found.items()
                 if not any(other[0] + DETOUR[a][b] < way[0] for b, other in found.items() if a != b)}
        self._advance(found, message)
        return self._settle()

    def finish(self) -> Iterator[_Edit]:
        """End the transcript; returns the remaining edits. `cost` is known from then on."""
        ends = []
        for state, (cost, edit) in self.best.items():
            added = MISSING[state]
            kinds = INSERT * len(added)
            ends.append((cost + COST[INSERT] * len(added), self._text(edit, kinds), state, edit, kinds, tuple(ROLES[r] for r in added)))
        self.cost, _, state, edit, kinds, roles = min(ends, key=itemgetter(0, 1))
        self._advance({state: (self.cost, edit, kinds, roles)}, None)
        return self._settle()


def _repaired(messages: Iterator[tuple]) -> Iterator[tuple[dict, list[_Edit]]]:
    """Feed the sorted messages (turn, role, text) of one transcript to its repair.

    Yields the counts so far and newly settled edits, at last with the total cost.
    """
    repair, seen, turns, last, before = Repair(), set(), 0, None, None
    first = None
    counts = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
    for turn, role, text in messages:
        role, text = " " if role is None else role, " " if text is None else text
        if turn is not None and turn != last:
            first = turn if first is None else first
            turns, last = turns + 1, turn
        said = text.rstrip(SPACE)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = ("blank" if not said else "duplicate" if key in seen
                 else "truncated" if said[-1] not in SENTENCE_ENDS else None)
        if said:
            seen.add(key)
        if fault:
            counts[fault] += 1
        if before is not None and before + role[:1] not in LEGAL:
            counts["illegal"] += 1
        before = role[:1]
        yield counts, repair.add((turn, role, text, fault), before, fault in ("blank", "duplicate"), fault == "truncated")
    rest = list(repair.finish())
    counts["gaps"] = last - first + 1 - turns if turns else 0
    counts["cost"] = repair.cost
    yield counts, rest


def _sorted_messages(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    named = rows.select(F.col(conversation).alias("id"), F.col(turn).cast("bigint").alias("turn"),
                        F.col(role).alias("role"), F.col(text).alias("text"))
    return named.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")


def _by_transcript(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    rows = (row for batch in batches for part in range(0, batch.num_rows, 256)
            for row in zip(*(column.to_pylist() for column in batch.slice(part, 256).columns), strict=True))
    for name, messages in groupby(rows, key=itemgetter(0)):
        yield name, (message[1:] for message in messages)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _map(rows: DataFrame, make, ddl: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return rows.mapInArrow(lambda batches: _in_batches(make(batches), schema), ddl)


EDIT_NAMES = {KEEP: "keep", REROLE: "rerole", DELETE: "delete", INSERT: "insert"}


def repair_transcripts(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """The cheapest edits that give every conversation a proper order of speakers.

    Messages are taken by turn (nulls first), then by role and text. Keeping one costs
    nothing, giving it another role 3, deleting it 4 and inserting an empty one 3. Blank
    messages and repetitions of an earlier one must be deleted; a message that does not end
    a sentence costs 3 more unless deleted. Of equally cheap repairs, the one whose edit
    initials (D, I, K, R) come first in the alphabet is taken.

    Returns one row per edit: conv_id, step (from 1), edit, fault, turn, role and text after
    the edit; a deleted message keeps its own. The rows without 'delete' are the repaired
    conversation. Null roles and texts read as one space; a role that starts with none of
    s, u and a cannot be kept. Further columns are left out.
    """
    kind = rows.schema[conversation].dataType.simpleString()

    def edits(batches):
        for name, messages in _by_transcript(batches):
            step = 0
            for _, settled in _repaired(messages):
                for edit in settled:
                    step += 1
                    turn, role, text, fault = edit.message or (None, None, "", None)
                    yield name, step, EDIT_NAMES[edit.kind], fault, turn, edit.role or role, text

    return _map(_sorted_messages(rows, conversation, turn, role, text), edits,
                f"`{conversation}` {kind}, step bigint, edit string, fault string, turn bigint, role string, text string")


def transcript_report(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text") -> DataFrame:
    """One row per conversation on its faults and its cheapest repair (see `repair_transcripts`).

    gaps = turn numbers missing between the first and the last; blank, duplicate and truncated
    count messages by their first fault; illegal = neighbours that may not follow each other;
    cost and audit = cost and initials of the edits; repaired_sha256 = checksum of the
    repaired lines `role:text`. One task reads a conversation from start to end, since a
    checksum can't be split, but holds only its unsettled messages and 16 bytes for each
    earlier one.
    """
    kind = rows.schema[conversation].dataType.simpleString()

    def report(batches):
        for name, messages in _by_transcript(batches):
            audit, digest, lines = [], hashlib.sha256(), 0
            for counts, settled in _repaired(messages):
                for edit in settled:
                    audit.append(edit.kind)
                    if edit.kind != DELETE:
                        _, role, text, _ = edit.message or (None, None, "", None)
                        line = f"{edit.role or role}:{text}"
                        digest.update((("\n" if lines else "") + line).encode("utf-8", "surrogatepass"))
                        lines += 1
            yield name, *counts.values(), "".join(audit), digest.hexdigest()

    return _map(_sorted_messages(rows, conversation, turn, role, text), report,
                f"`{conversation}` {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                "cost bigint, audit string, repaired_sha256 string")
