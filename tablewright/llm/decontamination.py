"""Find benchmark passages in documents with one Aho-Corasick automaton.

Benchmark texts are normalised to lower-case words and cut into windows of
consecutive words. All windows form one automaton, which reads each normalised
document once; hits are mapped back to the words of the original text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import map_text, take, texts

WINDOW = 10
# Largest benchmark text held in one automaton; a larger set is scanned in several passes.
BLOCK_BYTES = 16 << 20

# Words in the original text, and the byte table that leaves only their lower-case form and blanks.
WORD = re.compile("[^\\x00-/:-@\\[-`{-\\x7f]+")
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and any non-ASCII characters."""
    return text.encode().translate(TO_WORDS).split()


def as_line(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode()} "


def build_automaton(items: list[tuple[str | None, str]], window: int) -> ahocorasick.Automaton:
    """Automaton over all windows; a window's value is its word count and the ids of its items."""
    owners: dict[tuple[bytes, ...], set] = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            owners.setdefault(tuple(words[i : i + window]), set()).add(item)
    automaton = ahocorasick.Automaton()
    for words, ids in owners.items():
        automaton.add_word(as_line(list(words)), (len(words), frozenset(ids - {None})))
    if owners:
        automaton.make_automaton()
    return automaton


@lru_cache(maxsize=1)
def _automaton(items: Broadcast, window: int) -> ahocorasick.Automaton:
    """Built once for each Python worker."""
    return build_automaton(items.value, window)


def scan(words: list[bytes], automaton: ahocorasick.Automaton) -> tuple[np.ndarray, set]:
    """Which words lie in an occurrence of a window, and the items found."""
    line = as_line(words)
    found = list(automaton.iter(line)) if words and len(automaton) else []
    change, items = np.zeros(len(words) + 1, np.int64), set()
    if found:
        blanks = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32)
        for end, (size, ids) in found:
            last = int(np.searchsorted(blanks, end))  # blank number k follows word k - 1
            change[last - size] += 1
            change[last] -= 1
            items |= ids
    return np.cumsum(change[:-1]) > 0, items


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text", window: int = WINDOW, keep_text: bool = True) -> DataFrame:
    """Add n_words, hits (character range of every hit word) and item_ids (as strings).

    A word is hit if it lies in an occurrence of ``window`` consecutive words of
    an item; an item of fewer words must occur whole. Null texts and texts
    without words have no hits, items without words match nothing, repeated items
    count once, and words of an item without an id are hit but name no item.
    A benchmark of over ``BLOCK_BYTES`` is split by text and scanned in one pass a
    part, so that no automaton outgrows an executor.
    """
    items = take(benchmark, item, item_text).toDF("item", "body").where("body IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // BLOCK_BYTES
    found = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("body"), F.lit(blocks)) == block)
        pairs = [(None if r[0] is None else str(r[0]), r[1]) for r in part.toLocalIterator()]
        if block:
            found = found.withColumnsRenamed({"hits": "__hits", "item_ids": "__item_ids"})
        found = _scan_part(found, pairs, text, window, keep_text or block < blocks - 1)
        if block:
            found = found.withColumns({n: F.array_sort(F.array_union(n, f"__{n}")) for n in ("hits", "item_ids")})
            found = found.drop("__hits", "__item_ids")
    return found


def _scan_part(docs: DataFrame, items: list[tuple], text: str, window: int, keep_text: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def compute(column: pa.Array) -> dict:
        automaton = _automaton(shared, window)
        counts, hits, ids = [], [], []
        for value in texts(column):
            words = words_of(value)
            hit, found = scan(words, automaton)
            places = [m.span() for m in WORD.finditer(value)] if found or hit.any() else []
            counts.append(len(words))
            hits.append([{"start": places[i][0], "end": places[i][1]} for i in np.flatnonzero(hit)])
            ids.append(sorted(found))
        return {"n_words": counts, "hits": hits, "item_ids": ids}

    return map_text(docs, text, compute, "n_words long, hits array<struct<start: int, end: int>>, item_ids array<string>",
                    keep_text)
