"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the document, as
a token may run across a boundary. Here each document is encoded once; the byte
length of every token gives its place in the text, and the token ends are
joined to the section ends as sorted intervals.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tablewright.llm.frames import map_text, texts

# Split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of blanks that are too long for the split pattern.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer and the byte length of each of its tokens."""
    length = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        length[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), length


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokens of a text.

    The split pattern gives up on very long runs of blanks. It would take such a
    run as one piece, but for the last blank if a word follows, so these pieces
    are cut out and encoded on their own.
    """
    tokens, start = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode_ordinary(text[start : run.start()])
        tokens += encoding._encode_single_piece(text[run.start() : end])
        start = end
    return tokens + encoding.encode_ordinary(text[start:])


@lru_cache(maxsize=1)
def _encoder(ranks: Broadcast) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Built once for each Python worker."""
    return encoder(ranks.value)


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens per section, and how many tokens cross a boundary.

    Both arguments are ascending byte offsets of ends; sections cover the text.
    A crossing token counts for the section that holds its first byte (``first``)
    or its last byte (``last``).
    """
    token_starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    first = np.searchsorted(section_ends, token_starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    home = {"first": first, "last": last}[rule]
    return np.bincount(home, minlength=len(section_ends)), int((first != last).sum())


def line_ends(raw: bytes) -> np.ndarray:
    """Ends of the lines of a text; a line break belongs to the line it closes."""
    breaks = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10) + 1
    return breaks if len(breaks) and breaks[-1] == len(raw) else np.append(breaks, len(raw))


def section_token_counts(docs: DataFrame, rank_file: str, text: str = "text", rule: str = "first",
                         keep_text: bool = True) -> DataFrame:
    """Add n_tokens, section_tokens (one count per line) and n_crossing.

    The counts of the sections sum to n_tokens. Null and empty texts have no
    tokens and no sections. Repeated rows each get their own equal result. The
    rank file is read where the job starts; executors get its content.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"unknown rule {rule!r}")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def compute(column: pa.Array) -> dict:
        encoding, length = _encoder(ranks)
        totals, sections, crossing = [], [], []
        for value in texts(column):
            ends = np.cumsum(length[np.array(encode(encoding, value), np.int64)])
            counts, crossed = attribute(ends, line_ends(value.encode()), rule) if value else (ends, 0)
            totals.append(len(ends))
            sections.append(counts)
            crossing.append(crossed)
        return {"n_tokens": totals, "section_tokens": sections, "n_crossing": crossing}

    return map_text(docs, text, compute, "n_tokens long, section_tokens array<long>, n_crossing long", keep_text)
