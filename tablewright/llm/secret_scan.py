"""Find secrets in texts through a trigram index.

Every rule is a regular expression. From its syntax tree follows which trigrams
any match must contain, as clauses of alternatives. Each batch of texts gets an
inverted index (trigram to row numbers) over the trigrams that rules need;
intersecting postings leaves the candidate rows, and only those are searched
with the expression. Rules without a mandatory trigram search every row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property, reduce
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablewright.llm.frames import map_text, texts

# Most literal strings followed side by side while reading an expression.
WIDEST = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches count if ``group`` has at least ``least`` characters; ``span`` is the group that is reported."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    span: int = 0

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    @cached_property
    def clauses(self) -> list[frozenset[frozenset[str]]]:
        return trigram_clauses(self.pattern)


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----"),
    Rule("forge_token", r"(?:ghp|gho|ghu|ghs|ghr|glpat)[_-][A-Za-z0-9_-]{20,}"),
    Rule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    # Looks once from the start of a run of token characters, so that a long run of them is not searched from each of its places.
    Rule("web_token", r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-])[A-Za-z0-9_-]*?"
                      r"(eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+)", span=1),
    Rule("url_login", r"[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s/:@]+:[^\s/@]+@[A-Za-z0-9]"),
)


def _trigrams(literal: str) -> frozenset[str]:
    return frozenset(literal[i : i + 3] for i in range(len(literal) - 2))


def _clause(literals: set[str]) -> frozenset[frozenset[str]] | None:
    """Alternatives of which a match contains one; None if some literal has no trigram."""
    sets = {_trigrams(x) for x in literals}
    if frozenset() in sets:
        return None
    return frozenset(s for s in sets if not any(other < s for other in sets))


def trigram_clauses(pattern: str) -> list[frozenset[frozenset[str]]]:
    """What the lower-cased text around any match must contain.

    Every clause holds; a clause holds if all trigrams of one of its sets occur.
    """
    clauses: list = []
    open_literals = {""}

    def close() -> None:
        nonlocal open_literals
        if (found := _clause(open_literals)) is not None:
            clauses.append(found)
        open_literals = {""}

    def extend(options: set[str] | None) -> None:
        nonlocal open_literals
        if options is None or len(options) * len(open_literals) > WIDEST:
            close()
        if options is not None and len(options) <= WIDEST:
            open_literals = {a + b for a in open_literals for b in options}

    def strings(items) -> set[str] | None:
        """All strings a piece can match, or None if there are too many to list."""
        total = {""}
        for kind, value in items:
            if kind is op.LITERAL:
                part = {chr(value).lower()}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                part = {chr(v).lower() for _, v in value}
            elif kind is op.SUBPATTERN:
                part = strings(value[3])
            elif kind is op.BRANCH:
                parts = [strings(x) for x in value[1]]
                part = None if None in parts else set().union(*parts)
            elif kind is op.MAX_REPEAT and value[1] == 1:
                inner = strings(value[2])
                part = None if inner is None else inner | ({""} if value[0] == 0 else set())
            else:
                part = None
            if part is None or len(part) * len(total) > WIDEST:
                return None
            total = {a + b for a in total for b in part}
        return total

    def walk(items) -> None:
        for item in items:
            kind, value = item
            options = strings([item])
            if options is None and kind is op.SUBPATTERN:
                walk(value[3])
            elif options is None and kind is op.MAX_REPEAT and value[0] > 0:
                close()
                walk(value[2])
                close()
            else:
                extend(options)

    walk(_parser.parse(pattern))
    close()
    return clauses


def candidates(rule: Rule, postings: dict[str, np.ndarray], rows: int) -> np.ndarray:
    """Rows of a batch that can match, by union and intersection of postings."""
    found = np.arange(rows)
    for clause in rule.clauses:
        either = [reduce(np.intersect1d, [postings[t] for t in sorted(every)]) for every in clause]
        found = np.intersect1d(found, reduce(np.union1d, either))
    return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, text: str = "text",
                 keep_text: bool = True) -> DataFrame:
    """Add ``secrets``: array of (kind, start, end) in characters, end exclusive.

    Matches of one kind do not overlap; kinds may. The order is by start, then by
    the order of the rules. Null and empty texts have none; whole texts are searched
    however long they are, and repeated rows each get their own result.
    """
    needed = sorted({t for rule in rules for clause in rule.clauses for every in clause for t in every})

    def compute(column: pa.Array) -> dict:
        lower = pc.ascii_lower(column)
        postings = {t: np.flatnonzero(pc.fill_null(pc.match_substring(lower, t), False).to_numpy(zero_copy_only=False))
                    for t in needed}
        part = texts(column)
        found: list[list] = [[] for _ in part]
        for number, rule in enumerate(rules):
            for row in candidates(rule, postings, len(part)):
                for match in rule.regex.finditer(part[row]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[row].append((match.start(rule.span), number, match.end(rule.span)))
        return {"secrets": [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in sorted(x)] for x in found]}

    return map_text(docs, text, compute, "secrets array<struct<kind: string, start: int, end: int>>", keep_text)
