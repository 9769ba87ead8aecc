"""Repair conversations whose turns are missing, repeated, cut off or out of turn.

A sound conversation is an optional system message and then pairs of a user's
and the assistant's message. The repair is the cheapest series of edits that
makes a conversation sound, found by a Viterbi search over its messages.

The search keeps one survivor for each state: the best series of edits that
ends there. Survivors share most of their history, so they are leaves of one
tree of steps that point back and count what follows them. As soon as all
survivors descend from one step, the steps up to it are final: they go out and
are forgotten. So memory holds the undecided part only, however long a
conversation is, and equal costs are settled by comparing that whole part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# No continuation of a survivor saves more than this against following it from
# the best one: two inserted messages bridge any two states.
MARGIN = 2 * INSERT_COST

# States by the last message that stays: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The state that a message of each initial leads to.
AFTER = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

EDITS = "conv_id long, place long, edit string, turn long, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


class Message(NamedTuple):
    """One message as it came in; ``fault`` is blank, duplicate, truncated or None."""

    turn: int | None
    role: str
    text: str
    fault: str | None


class _Step:
    """Edits for one message; ``heirs`` counts the steps and survivors that follow it."""

    __slots__ = ("before", "edits", "state", "message", "heirs")

    def __init__(self, before: _Step | None, edits: str, state: int, message: Message | None):
        self.before, self.edits, self.state, self.message, self.heirs = before, edits, state, message, 0
        if before is not None:
            before.heirs += 1


def _release(step: _Step | None) -> None:
    """One follower less; steps that nothing follows are forgotten."""
    while step is not None:
        step.heirs -= 1
        if step.heirs:
            return
        step = step.before


def _undecided(step: _Step) -> list[_Step]:
    """The steps after the last final one, in order."""
    found = []
    while step.before is not None:
        found.append(step)
        step = step.before
    return found[::-1]


def _edits(step: _Step) -> str:
    return "".join(s.edits for s in _undecided(step))


def _choices(state: int, message: Message) -> Iterator[tuple[int, str, int]]:
    """What can be done with a message after ``state``: cost, edits and the new state."""
    for begin, first, cost in ((state, "", 0), (NEXT[state], "I", INSERT_COST)):
        yield cost + DELETE_COST, first + "D", begin
        if message.fault in ("blank", "duplicate"):
            continue
        cost += TRUNCATED_COST if message.fault == "truncated" else 0
        kept = AFTER.get((begin, message.role[:1]))
        if kept is not None:
            yield cost, first + "K", kept
        yield cost + REROLE_COST, first + "R", NEXT[begin]


class Repair:
    """The search over one conversation; ``add`` and ``finish`` return the steps that became final."""

    def __init__(self):
        self.root = _Step(None, "", NONE, None)
        self.root.heirs = 1
        self.alive: dict[int, tuple[int, _Step]] = {NONE: (0, self.root)}
        self.cost = 0

    def add(self, message: Message) -> list[_Step]:
        best: dict[int, tuple[int, str, _Step]] = {}
        for state, (spent, step) in self.alive.items():
            for cost, edits, after in _choices(state, message):
                known = best.get(after)
                if known is None or spent + cost < known[0] or (
                    spent + cost == known[0] and _edits(step) + edits < _edits(known[2]) + known[1]
                ):
                    best[after] = (spent + cost, edits, step)
        limit = min(cost for cost, _, _ in best.values()) + MARGIN
        return self._follow({s: (c, _Step(step, edits, s, message)) for s, (c, edits, step) in best.items() if c <= limit})

    def finish(self) -> list[_Step]:
        """Close the conversation, with an answer if the last question has none."""
        ends = [(cost, _edits(step), step, "") for state, (cost, step) in self.alive.items() if state in (NONE, ASSISTANT)]
        if USER in self.alive:
            cost, step = self.alive[USER]
            ends.append((cost + INSERT_COST, _edits(step) + "I", step, "I"))
        self.cost, _, step, last = min(ends, key=lambda end: end[:2])
        return self._follow({ASSISTANT: (self.cost, _Step(step, last, ASSISTANT if last else step.state, None))})

    def _follow(self, alive: dict[int, tuple[int, _Step]]) -> list[_Step]:
        for _, step in alive.values():
            step.heirs += 1
        for _, step in self.alive.values():
            _release(step)
        self.alive = alive
        final = []
        for step in _undecided(next(iter(alive.values()))[1]):
            if self.root.heirs > 1:
                break
            final.append(step)
            self.root, step.before = step, None
        return final


def _changes(step: _Step, state: int) -> Iterator[tuple[str, int | None, str | None, str | None]]:
    """Each edit of a step after ``state``: the edit, and turn, role and text of the message that results."""
    for edit in step.edits:
        message = step.message
        if edit == "I":
            state = NEXT[state]
            yield edit, None, ROLES[state], ""
        elif edit == "D":
            yield edit, message.turn, None, None
        else:
            yield edit, message.turn, message.role if edit == "K" else ROLES[NEXT[state]], message.text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Message | None]]:
    """Messages with their conversation; None as message ends a conversation."""
    known = current = None
    for batch in batches:
        for conversation, *rest in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]):
            if known and conversation != current:
                yield current, None
            known, current = True, conversation
            yield conversation, Message(*rest)
    if known:
        yield current, None


def _write_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, repair, state, place, size = [], Repair(), NONE, 0, 0
    for conversation, message in _conversations(batches):
        for step in repair.add(message) if message else repair.finish():
            for edit, turn, role, text in _changes(step, state):
                rows.append((conversation, place, edit, turn, role, text))
                place, size = place + 1, size + len(text or "")
            state = step.state
        if message is None:
            repair, state, place = Repair(), NONE, 0
        if len(rows) >= 10_000 or size > 10_000_000:
            yield _batch(rows, EDITS)
            rows, size = [], 0
    yield _batch(rows, EDITS)


def _write_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    fresh = lambda: (Repair(), NONE, [], hashlib.sha256(), {"blank": 0, "duplicate": 0, "truncated": 0}, [None, None, 0], None, 0, True)
    repair, state, audit, digest, faults, turns, initial, illegal, empty = fresh()
    for conversation, message in _conversations(batches):
        if message:
            if message.fault:
                faults[message.fault] += 1
            if message.turn is not None and message.turn != turns[1]:  # turns come in order
                turns = [message.turn if turns[0] is None else turns[0], message.turn, turns[2] + 1]
            illegal += initial is not None and initial + message.role[:1] not in ("su", "ua", "au")
            initial = message.role[:1]
        for step in repair.add(message) if message else repair.finish():
            for edit, _, role, text in _changes(step, state):
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                    empty = False
            state = step.state
        if message is None:
            gaps = 0 if turns[0] is None else turns[1] - turns[0] + 1 - turns[2]
            rows.append((conversation, gaps, *faults.values(), illegal, repair.cost, "".join(audit), digest.hexdigest()))
            repair, state, audit, digest, faults, turns, initial, illegal, empty = fresh()
            if len(rows) >= 10_000:
                yield _batch(rows, REPORT)
                rows = []
    yield _batch(rows, REPORT)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, pa.int64() if k == "long" else pa.string()) for c, k in zip(columns, kinds)], names)


def in_turn(conversations: DataFrame) -> DataFrame:
    """Messages with their first fault, whole conversations in one partition each and in order of turns.

    Null roles and texts count as one space. Messages of equal turn go by role
    and text, those without a turn come first. A message is blank if it has no
    character but white space, a duplicate if an earlier one has its role and
    text, and truncated if it doesn't end in a full stop, question or exclamation mark.
    """
    filled = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    ended = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (
        F.when(ended == "", "blank")
        .when(F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1, "duplicate")
        .when(~F.substring(ended, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return filled.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order (``place``), with the messages that result.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Keep
    (K) costs 0, giving a message to the user or assistant (R) 1, deleting it
    (D) 2, inserting an empty one (I) 5; a truncated message that stays costs 5
    more. Blank and duplicate ones always go, and a message of no or another role
    can't stay as it is. Of equally cheap series the one
    whose letters sort first is taken. Rows without a ``conv_id`` are one
    conversation. A conversation is read in order by one task, as each message
    depends on those before, but never held there as a whole.
    """
    return in_turn(conversations).mapInArrow(_write_edits, EDITS)


def report_repairs(conversations: DataFrame) -> DataFrame:
    """Per conversation, its faults, the cost and letters of its edits and a hash of the repaired text.

    ``gaps`` counts turns missing between the first and the last; ``illegal``
    neighbours whose roles don't follow each other. The hash is of
    ``role:text`` of the messages that stay, joined by newlines.
    """
    return in_turn(conversations).mapInArrow(_write_reports, REPORT)
