"""Chat repair against a search through all lists of edits. All chat turns are made up for the test."""

from __future__ import annotations

import itertools
import random
import re

from tablewright.llm import conversations
from tablewright.llm.conversations import Audit, cheapest_audit, precedes


def every_audit(messages: str):
    """(cost, audit) of all edits that give a legal chat, with up to two messages inserted at each place."""
    def extend(i: int, cost: int, audit: str, roles: str):
        for given in ("", "u", "a", "ua", "au"):
            now, paid, spelled = roles + given, cost + 5 * len(given), audit + "I" * len(given)
            if i == len(messages):
                if re.fullmatch("(s?(ua)+)?", now):
                    yield paid, spelled
                continue
            yield from extend(i + 1, paid + 2, spelled + "D", now)
            if messages[i] != "-":
                kept = paid + 5 * messages[i].isupper()
                for edit, role, more in (("K", messages[i].lower(), 0), ("R", "u", 1), ("R", "a", 1)):
                    if re.fullmatch("s?(ua)*u?", now + role):
                        yield from extend(i + 1, kept + more, spelled + edit, now + role)
    return extend(0, 0, "", "")


def test_audits_are_the_cheapest_and_first():
    draw = random.Random(5)
    assert cheapest_audit("") == (0, "")
    for messages in [*map("".join, itertools.product("suaU-", repeat=2)), *("".join(draw.choices("suaxSUA-", k=4)) for _ in range(60))]:
        assert cheapest_audit(messages) == min(every_audit(messages)), messages


def test_order_of_audits_survives_equal_hashes(monkeypatch):
    def linked(letters: str) -> Audit:
        audit = Audit()
        for letter in letters:
            audit = Audit(audit, letter)
        return audit

    draw = random.Random(6)
    words = ["".join(draw.choices("DK", k=draw.randrange(12))) for _ in range(40)]
    for prime in (conversations.PRIME, 3):
        monkeypatch.setattr(conversations, "PRIME", prime)
        for a, b in itertools.permutations(words, 2):
            assert precedes(linked(a), linked(b)) == (a < b)


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 1, "user", "Two."), (2, 2, "assistant", " \n"),
    (3, None, None, None), (4, 5, "assistant", "cut off in"), (None, 1, "user", "No id."), (None, 2, "assistant", "Same."),
]


def test_repaired_chats(spark):
    chats = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, cost string")
    audits = conversations.audit_conversations(chats)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {1: (0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 0, 2, 5, "KDRD"), 3: (1, 0, 0, 0, 2, "D"), 4: (0, 0, 1, 0, 2, "D"),
                     None: (0, 0, 0, 0, 0, "KK")}
    repaired = conversations.repair_conversations(chats, audits)
    rows = {(r.conv_id, r.place): (r.role, r.text) for r in repaired.collect()}
    assert rows == {(1, 0): ("system", "Be brief."), (1, 1): ("user", "Hi."), (1, 2): ("assistant", "Hello!"), (2, 0): ("user", "One?"),
                    (2, 1): ("assistant", "Two."), (None, 0): ("user", "No id."), (None, 1): ("assistant", "Same.")}
    assert conversations.chat_digests(repaired).count() == 3
    assert conversations.audit_conversations(chats.limit(0)).count() == 0


def test_a_long_chat_with_inserted_messages(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(5001)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audits = conversations.audit_conversations(chats)
    assert (audits.first().cost, len(audits.first().audit)) == (2, 5001)
    assert conversations.repair_conversations(chats, audits).count() == 5000
