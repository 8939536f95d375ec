"""Repair chats so that user and assistant take turns, by the cheapest list of edits.

A repaired chat is empty or an optional system message followed by pairs of a user
and an assistant message. Every message is kept, given another role or deleted,
and empty messages may be inserted; the edits' initials in order are the audit of
the chat, and of equally cheap audits the first in alphabetical order counts.

The search keeps one audit for each role that may come next. Audits share their
beginnings as linked nodes. A node knows its ancestors at distances 1, 2, 4 and so
on and a hash of all letters up to it, so the place where two audits part is found
in a logarithmic number of steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.llm.frames import bound_batches

# Costs of edits, and of a kept message that breaks off in mid-sentence.
RENAME, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
# What may follow: the state after nothing, a system, a user and an assistant message, and the states that may end a chat.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (START, ASSISTANT)
PRIME, BASE = (1 << 61) - 1, 1_000_003
BLANKS = " \t\n\v\f\r"
# Roles that edits can give.
GIVEN = {"u": "user", "a": "assistant"}
TURNS = list(GIVEN.values())


class Audit:
    """The last letter of an audit, linked to what comes before it."""

    __slots__ = ("letter", "length", "hash", "up")

    def __init__(self, before: Audit | None = None, letter: str = "") -> None:
        self.letter = letter
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * BASE + ord(letter)) % PRIME if before else 0
        self.up: list[Audit] = []
        while before:
            self.up.append(before)
            far = len(self.up) - 1
            before = before.up[far] if far < len(before.up) else None

    def first(self, length: int) -> Audit:
        """The beginning of this audit of the given length."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def __str__(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


def same(a: Audit, b: Audit) -> bool:
    """Whether two audits of one length with equal hashes are equal, letter by letter until they share a node."""
    while a is not b and a.length:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def precedes(a: Audit, b: Audit) -> bool:
    """Whether ``a`` comes before ``b`` in alphabetical order."""
    length = min(a.length, b.length)
    x, y = a.first(length), b.first(length)
    if x.hash != y.hash:
        for far in reversed(range(len(x.up))):
            if far < len(x.up) and x.up[far].hash != y.up[far].hash:
                x, y = x.up[far], y.up[far]
        if same(x.up[0], y.up[0]):
            return x.letter < y.letter
    elif same(x, y):
        return a.length < b.length
    return str(a) < str(b)


def _offer(best: dict[int, tuple[int, Audit]], state: int, cost: int, before: Audit, letter: str) -> None:
    held = best.get(state)
    if held and held[0] < cost:
        return
    audit = Audit(before, letter)
    if not held or cost < held[0] or precedes(audit, held[1]):
        best[state] = cost, audit


def _insert(best: dict[int, tuple[int, Audit]]) -> None:
    """Offer states that one or two inserted messages lead to."""
    for _ in range(2):
        for state, (cost, audit) in list(best.items()):
            for initial, then in NEXT[state].items():
                if initial in GIVEN:
                    _offer(best, then, cost + INSERT, audit, "I")


@lru_cache(maxsize=1 << 16)
def cheapest_audit(messages: str) -> tuple[int, str]:
    """Cost and audit of a chat given by one character for each message.

    That is the initial of its role, in upper case if the text breaks off, or a
    dash if the message has to be deleted.
    """
    best = {START: (0, Audit())}
    for message in messages:
        _insert(best)
        after: dict[int, tuple[int, Audit]] = {}
        for state, (cost, audit) in best.items():
            _offer(after, state, cost + DELETE, audit, "D")
            if message == "-":
                continue
            kept = cost + BROKEN_OFF * message.isupper()
            for initial, then in NEXT[state].items():
                if initial == message.lower():
                    _offer(after, then, kept, audit, "K")
                elif initial in GIVEN:
                    _offer(after, then, kept + RENAME, audit, "R")
        best = after
    _insert(best)
    ends = [best[state] for state in ENDS if state in best]
    cost, audit = ends[0]
    for other, rival in ends[1:]:
        if other < cost or other == cost and precedes(rival, audit):
            cost, audit = other, rival
    return cost, str(audit)


class Chat:
    """Faults of a chat, read message by message."""

    def __init__(self) -> None:
        self.messages: list[str] = []
        self.seen: set[bytes] = set()
        self.faults: Counter[str] = Counter()
        self.initial: str | None = None

    def read(self, role: str, text: str) -> None:
        initial = role[:1]
        self.faults["illegal"] += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        said = text.rstrip(BLANKS)
        mark = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if mark in self.seen else "truncated" if said[-1] not in ".!?" else None
        self.seen.add(mark)
        if fault:
            self.faults[fault] += 1
        known = initial if initial in NEXT[START] or initial in GIVEN else "x"
        self.messages.append("-" if fault in ("blank", "duplicate") else known.upper() if fault else known)


def _in_order(chats: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of each chat together, by turn (nulls first), then role and text."""
    return chats.repartition("chat").sortWithinPartitions("chat", *extra, F.col("turn").asc_nulls_first(), "role", "text")


def _messages(conversations: DataFrame, conv_id: str) -> DataFrame:
    return conversations.select(F.col(conv_id).alias("chat"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))


AUDIT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audit_conversations(conversations: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """(conv_id, blank, duplicate, truncated, illegal, cost, audit) for every chat of (conv_id, turn, role, text).

    Each message counts for its first fault: without text, equal to an earlier one
    in role and text, or not ending in a full stop, exclamation or question mark.
    ``illegal`` counts neighbours whose roles may not follow each other. Messages
    of one turn go by role and text; null roles and texts count as empty, and rows
    without a chat are one chat. The messages pass one by one: what stays in
    memory of a chat is a digest and a few links for each message, never its text.
    """
    bound_batches(conversations.sparkSession)
    rows = _in_order(_messages(conversations, conv_id))
    result = StructType([rows.schema["chat"], *StructType.fromDDL(AUDIT)])
    names = result.names[1:5]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, current, done = None, object(), []

        def close() -> None:
            if chat:
                done.append((current, *[chat.faults[n] for n in names], *cheapest_audit("".join(chat.messages))))

        def rows_done() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(result)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=result.names)
            done.clear()
            return batch

        types = []
        for batch in batches:
            types = [batch.schema.field("chat").type, *[pa.int64()] * 5, pa.string()]
            for key, role, text in zip(*[batch.column(c).to_pylist() for c in ("chat", "role", "text")]):
                if key != current:
                    close()
                    chat, current = Chat(), key
                chat.read(role, text)
            yield rows_done()
        if chat:
            close()
            yield rows_done()

    return rows.mapInArrow(run, result).withColumnRenamed("chat", conv_id)


def repair_conversations(conversations: DataFrame, audits: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """(conv_id, place, role, text) of the repaired chats; ``audits`` come from :func:`audit_conversations`.

    ``place`` counts the messages of a chat from 0. Chats without any message left
    have no rows.
    """
    bound_batches(conversations.sparkSession)
    rows = _messages(conversations, conv_id).withColumn("message", F.lit(1))
    heads = audits.select(F.col(conv_id).alias("chat"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"),
                          F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("message"))
    ordered = _in_order(heads.unionAll(rows), ("message",))
    result = StructType([rows.schema["chat"], *StructType.fromDDL("place long, role string, text string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, first = "", 0, 0, 0
        for batch in batches:
            out: list[tuple] = []

            def insert(chat: object) -> None:
                nonlocal at, place
                while at < len(audit) and audit[at] == "I":
                    out.append((chat, place, TURNS[(place - first) % 2], ""))
                    at, place = at + 1, place + 1

            for chat, role, text, message in zip(*[batch.column(c).to_pylist() for c in ("chat", "role", "text", "message")]):
                if not message:
                    audit, at, place = text, 0, 0
                    first = (len(audit) - audit.count("D")) % 2
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        out.append((chat, place, role if edit == "K" else TURNS[(place - first) % 2], text))
                        place += 1
                insert(chat)
            columns = list(zip(*out)) or [()] * 4
            types = [batch.schema.field("chat").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=result.names)

    return ordered.mapInArrow(run, result).withColumnRenamed("chat", conv_id)


def chat_digests(repaired: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """(conv_id, digest) over the lines ``role:text`` of each chat that has messages left.

    The rows are digested as they pass, so ``repaired`` has to come straight from
    :func:`repair_conversations`, which keeps a chat together and in order.
    """
    rows = repaired.withColumnRenamed(conv_id, "chat")
    result = StructType([rows.schema["chat"], *StructType.fromDDL("digest string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, digest, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field("chat").type
            for key, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if place == 0:
                    if digest:
                        done.append((chat, digest.hexdigest()))
                    chat, digest = key, sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((kind, pa.string()))], names=result.names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([chat], kind), pa.array([digest.hexdigest()])], names=result.names)

    return rows.mapInArrow(run, result).withColumnRenamed("chat", conv_id)
