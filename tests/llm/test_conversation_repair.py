"""Conversation repair against trying every series of edits. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from stay_analytics.llm.conversation_repair import Message, Repair, repair_conversations, report_repairs

SOUND = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id long, turn long, role string, text string, fault int"


def cheapest(messages: list[Message]) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest edits, those that sort first among equals, by trying all with up to two inserts in each gap."""
    best = None

    def edit(at: int, cost: int, audit: str, made: list[tuple[str, str]]) -> None:
        nonlocal best
        for added in ([], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]):
            spent, letters, now = cost + 5 * len(added), audit + "I" * len(added), made + [(r, "") for r in added]
            if best and spent > best[0]:
                continue
            if at == len(messages):
                if SOUND.match("".join(r[:1] or "?" for r, _ in now)) and (best is None or (spent, letters) < best[:2]):
                    best = (spent, letters, now)
                continue
            m = messages[at]
            edit(at + 1, spent + 2, letters + "D", now)
            if m.fault not in ("blank", "duplicate"):
                spent += 5 * (m.fault == "truncated")
                edit(at + 1, spent, letters + "K", [*now, (m.role, m.text)])
                for role in ("user", "assistant"):
                    edit(at + 1, spent + 1, letters + "R", [*now, (role, m.text)])

    edit(0, 0, "", [])
    return best


def _conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(9)
    found = {}
    for conversation in [None, *range(250)]:
        turns = sorted((rng.choice([None, *range(9)]) for _ in range(rng.randint(1, 5))), key=lambda t: (t is not None, t))
        roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
        rows = [(t, rng.choice(roles), rng.choice(["Yes.", "So?", "Why", "no! \n", "\t ", "", None, f"{i} is."])) for i, t in enumerate(turns)]
        found[conversation] = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or " " * (r[1] is None), r[2] or " " * (r[2] is None)))
    return found


def _messages(rows: list[tuple]) -> list[Message]:
    seen, found = set(), []
    for turn, role, text in rows:
        role, text = (" " if v is None else v for v in (role, text))
        ended = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not ended else "duplicate" if (role, text) in seen else None if ended[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(Message(turn, role, text, fault))
    return found


def test_repairs_are_the_cheapest(spark):
    conversations = _conversations()
    rows = spark.createDataFrame([(c, *r, 1) for c, own in conversations.items() for r in own], SCHEMA).repartition(5)
    reports = {r.conv_id: r for r in report_repairs(rows).collect()}
    edits = defaultdict(list)
    for r in sorted(repair_conversations(rows).collect(), key=lambda r: r.place):
        edits[r.conv_id].append(r)
    assert reports.keys() == conversations.keys()
    for conversation, own in conversations.items():
        messages, r = _messages(own), reports[conversation]
        cost, audit, made = cheapest(messages)
        assert (r.cost, r.audit) == (cost, audit)
        assert "".join(e.edit for e in edits[conversation]) == audit
        assert [(e.role, e.text) for e in edits[conversation] if e.edit != "D"] == made
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in made).encode()).hexdigest()
        turns = [m.turn for m in messages if m.turn is not None]
        assert r.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        initials = [m.role[:1] for m in messages]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        for fault in ("blank", "duplicate", "truncated"):
            assert r[fault] == sum(m.fault == fault for m in messages)


def test_long_conversations_are_settled_along_the_way():
    rng, repair, waiting = random.Random(2), Repair(), 0
    for i in range(20_000):
        fault = rng.choice([None, None, None, "truncated", "blank"])
        waiting += 1 - len(repair.add(Message(i, rng.choice(["user", "assistant", "system"]), "text", fault)))
        assert waiting < 500
    assert len(repair.finish()) == waiting + 1


def test_very_long_texts_and_no_rows(spark):
    text = "word " * 400_000 + "end."
    found = report_repairs(spark.createDataFrame([(1, 0, "user", text, 0), (1, 1, "assistant", text, 0)], SCHEMA)).collect()
    assert [(r.audit, r.repaired_sha256) for r in found] == [("KK", hashlib.sha256(f"user:{text}\nassistant:{text}".encode()).hexdigest())]
    assert report_repairs(spark.createDataFrame([], SCHEMA)).collect() == []
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
