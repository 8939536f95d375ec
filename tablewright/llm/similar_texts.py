"""Group documents whose word shingles overlap by a given Jaccard similarity.

The search is exact. Shingles have one global order, rare ones first. Two sets
that are similar enough share at least ``l`` shingles among the first
``n - needed + l`` of each, for any ``l``: a longer prefix demands more matches.
Each document picks its own ``l`` by the estimated cost of its candidates, and a
pair must share the smaller of the two numbers before it is verified.

Large groups of near copies would have many pairs, so they are contracted first:
documents with equal shingles are one class, and a class that shares several of
its lowest hashes with the most copied holder of those is verified against that one
alone. Afterwards only pairs between different groups are sought.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.frames import map_text, stage, take, texts

# Lowest hashes by which copies find their original, and how many of them must agree.
STAR_KEYS, STAR_MATCHES = 6, 3
# A shingle is known as frequent from FREQUENT documents on; the number doubles until at most MOST_FREQUENT shingles are.
# Shingles are counted by 32 bits, a range of COUNTED codes at a time. Counts decide only the order of shingles, thus the cost
# and not the result.
FREQUENT, MOST_FREQUENT, COUNTED = 8, 1 << 22, 1 << 22
# Codes that a task gathers before it passes them on.
GATHERED = 1 << 20
# Copies that are verified against their original in one group, and the bits of the filter for documents to verify.
VERIFIED, FILTER_BITS = 256, 1 << 28
# Matches a document may demand (all it can if it has fewer shingles), the cost of verifying a pair in shingles sent, and
# the chance partners of a rare shingle.
MATCHES = np.array([8, 12, 16, 24])
PAIR_COST, CHANCE = 20.0, 0.2
# Matches by which pairs are found before all of them are counted.
FIRST_MATCHES = 3

MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63,
                0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xD6E8FEB86659FD93], np.uint64)


# Texts are hashed together in chunks of about this many bytes.
CHUNK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64, for 2**bits places."""
    steps = [np.full(1 << bits, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64))]
    for x in steps:
        x[0] = 1
    return tuple(np.multiply.accumulate(x) for x in steps)


def word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of ``raw``, which ends in a blank.

    A word's hash is the polynomial of its bytes: a difference of running sums,
    moved back to the first place.
    """
    data = np.frombuffer(raw, np.uint8)
    up, down = _powers(max(19, len(raw).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * up[: len(data)], dtype=np.uint64)])
    turns = np.flatnonzero(np.diff(np.concatenate([[True], IS_BLANK[data]])))
    starts, ends = turns[::2], turns[1::2]
    value = (sums[ends] - sums[starts]) * down[starts]
    return (value ^ (value >> np.uint64(32))) * MIX[1], starts


def shingle_sets(batch: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text, A-Z lower-cased.

    A text of fewer words is one shingle; a text without words has none.
    """
    sets, chunk, held = [], [], 0
    for number, text in enumerate(batch, 1):
        chunk.append(text.encode().lower())
        held += len(chunk[-1]) + 1
        if held >= CHUNK_BYTES or number == len(batch):
            code, starts = word_hashes(b" ".join(chunk) + b" ")
            ends = np.searchsorted(starts, np.cumsum([len(raw) + 1 for raw in chunk]))
            sets += [_shingles(code[a:b], width) for a, b in zip([0, *ends[:-1]], ends)]
            chunk, held = [], 0
    return sets


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    size = min(width, len(words))
    if not size:
        return np.zeros(0, np.int64)
    count = len(words) - size + 1
    value = words[:count] * MIX[0] + np.uint64(size)
    for i in range(1, size):
        value += words[i : count + i] * MIX[i]
    value ^= value >> np.uint64(31)
    value *= MIX[0]
    value = np.sort((value ^ (value >> np.uint64(29))).view(np.int64))
    return value[np.concatenate([[True], value[1:] != value[:-1]])]


def needed(size: int, percent: int) -> int:
    """Least overlap of a set of ``size`` with any set that is similar enough."""
    return -(-percent * size // 100)


def prefix(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Places of the shingles to compare, rare ones first; more of them where candidates would cost more."""
    order = np.argsort(counts, kind="stable")
    least = needed(len(shingles), percent)
    matches = np.unique(np.minimum(MATCHES, least))
    length = len(shingles) - least + matches
    partners = np.concatenate([[0], np.cumsum(counts[order] + CHANCE)])[length]
    return order[: length[np.argmin(length + PAIR_COST * partners / matches)]]


def _short(shingles: np.ndarray) -> np.ndarray:
    """32 bits of each shingle, by which they are counted."""
    return shingles.astype(np.uint32)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Replace the text by the number of its shingles, a hash of the set and its lowest hashes."""
    def compute(column: pa.Array) -> dict:
        sets = shingle_sets(texts(column), width)
        return {"n_shingles": [len(s) for s in sets], "class": _classes(sets), "lowest": [s[:STAR_KEYS] for s in sets]}

    return map_text(docs, "text", compute, "n_shingles long, class long, lowest array<long>", keep_text=False)


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers by significance of their bytes, so that leading zeros lie together and compress."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _frequent(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Short forms of the frequent shingles, sorted, and in how many documents each is.

    Every shingle of every text is counted. Tasks pass on sorted codes as steps
    from one to the next, and each range of codes is summed in one array.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def passed_on() -> pa.RecordBatch:
            codes, counts = np.unique(np.concatenate([*held, np.zeros(0, np.uint32)]), return_counts=True)
            held.clear()
            ranges = np.searchsorted(codes, np.arange(0, (1 << 32) + 1, COUNTED))
            rows = [(i, _planes(np.diff(codes[a:b], prepend=np.uint32(i * COUNTED))), _planes(counts[a:b]))
                    for i, (a, b) in enumerate(zip(ranges, ranges[1:])) if a < b]
            return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int32(), pa.binary(), pa.binary()))],
                                              names=["range", "steps", "counts"])

        for batch in batches:
            held += [_short(s) for s in shingle_sets(texts(batch.column(0)), width)]
            if sum(map(len, held)) >= GATHERED:
                yield passed_on()
        yield passed_on()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, current = np.zeros(COUNTED, np.uint32), None

        def frequent() -> pa.RecordBatch:
            at = np.flatnonzero(sums >= FREQUENT)
            found = pa.RecordBatch.from_arrays([pa.array(at + current * COUNTED, pa.int64()), pa.array(sums[at], pa.int64())], names=["token", "n"])
            sums.fill(0)
            return found

        for batch in batches:
            for number, steps, counts in zip(*[c.to_pylist() for c in batch.columns]):
                if number != current and current is not None:
                    yield frequent()
                current = number
                sums[np.cumsum(_numbers(steps), dtype=np.int64)] += _numbers(counts)
        if current is not None:
            yield frequent()

    gathered = docs.select("text").mapInArrow(gather, "range int, steps binary, counts binary")
    found = stage(gathered.repartition("range").sortWithinPartitions("range").mapInArrow(add, "token long, n long"), "frequent-shingles")
    least = FREQUENT
    while found.where(F.col("n") >= least).count() > MOST_FREQUENT:
        least *= 2
    table = found.where(F.col("n") >= least).toArrow()
    order = np.argsort(table["token"].to_numpy())
    return table["token"].to_numpy()[order].astype(np.uint32), table["n"].to_numpy()[order].astype(np.float32)


def _prefixes(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], width: int, percent: int) -> DataFrame:
    """Each text as a hash of its shingles (a), their number (n), the prefix, and how many shingles of that are not ``frequent``.

    The prefix holds short forms. Where two shingles share one, the second is left out as if it came after the prefix.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def compute(column: pa.Array) -> dict:
        known, known_counts = shared.value
        sets = shingle_sets(texts(column), width)
        chosen, rare = [], []
        for shingles in sets:
            codes, counts = _short(shingles), np.zeros(len(shingles))
            if len(known):
                at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                counts = np.where(known[at] == codes, known_counts[at], 0)
            places = prefix(shingles, counts, percent) if len(shingles) else np.zeros(0, np.int64)
            places = places[np.sort(np.unique(codes[places], return_index=True)[1])]
            chosen.append(codes[places].view(np.int32))
            rare.append(np.count_nonzero(counts[places] == 0))
        return {"a": _classes(sets), "n": [len(s) for s in sets], "prefix": chosen, "rare": rare}

    return map_text(docs.select("text"), "text", compute, "a long, n long, prefix array<int>, rare int", keep_text=False)


def _with_groups(prefixes: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of ``prefixes`` for each class, with its group; most classes are one text and a group of their own."""
    special = classes.where("copies > 1").select("a").unionAll(groups.select(F.col("node").alias("a"))).distinct()
    marked = mark_likely(prefixes, "a", stage(special, "special-classes"))
    alone = marked.where("NOT likely").withColumn("group", F.col("a"))
    others = marked.where("likely").dropDuplicates(["a"]).join(groups.toDF("a", "root"), "a", "left").withColumn("group", F.coalesce("root", "a"))
    names = ("a", "group", "n", "rare", "prefix")
    return alone.select(*names).unionAll(others.select(*names))


def _classes(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)


def mark_likely(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Add ``likely``: whether the value of ``column`` is in that of ``wanted``; true for a few others too.

    The wanted values are marked in a bitmap of limited size, which is sent to the
    rows, so these stay where they are however many are wanted.
    """
    bits = max(1 << 20, min(FILTER_BITS, 1 << (64 * wanted.count()).bit_length()))
    at = F.pmod(F.xxhash64(column), F.lit(bits))
    place = [F.shiftright(at, 15).alias("page"), (at % (1 << 15)).alias("bit")]
    pages = wanted.select(*place).repartition("page").groupBy("page").agg(F.bitmap_construct_agg("bit").alias("marks"))
    joined = rows.select("*", *place).join(F.broadcast(pages), "page", "left")
    byte = F.conv(F.hex(F.substring("marks", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return joined.select(*rows.columns, F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False)).alias("likely"))


def _verified(pairs: DataFrame, originals: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) of classes whose shingle sets are similar enough."""
    ends = pairs.select("a").unionAll(pairs.select("b")).distinct()
    wanted = stage(ends.join(originals.select("a", "key"), "a"), "similar-wanted")

    def compute(column: pa.Array) -> dict:
        found = shingle_sets(texts(column), width)
        return {"class": _classes(found), "shingles": [s.tobytes() for s in found]}

    sets = map_text(mark_likely(docs, "key", wanted).where("likely").select("text"), "text", compute, "class long, shingles binary", keep_text=False)
    sets = stage(sets.join(wanted.select(F.col("a").alias("class")), "class", "leftsemi").dropDuplicates(["class"]), "shingles")
    # An original with very many copies is compared in several groups.
    groups = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / VERIFIED).alias("groups"))
    spread = pairs.join(groups, "b").select("a", "b", F.pmod("a", "groups").alias("part"))
    rights = sets.toDF("b", "right").join(groups, "b").select("b", "right", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"))
    sides = spread.join(sets.toDF("a", "left"), "a").join(rights, ["b", "part"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(s.as_py(), np.int64) for s in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stage(sides.select("a", "b", "left", "right").mapInArrow(check, "a long, b long"), "similar-pairs")


def _star_pairs(classes: DataFrame) -> DataFrame:
    """(a, b): classes and the most copied class that shares several of their lowest hashes."""
    tokens = classes.select("a", "copies", "key", F.explode("lowest").alias("token"))
    holder = tokens.groupBy("token").agg(F.min_by("a", F.struct(-F.col("copies"), "key")).alias("b"))
    shared = tokens.select("a", "token").join(holder, "token").where("a <> b").groupBy("a", "b").count()
    return stage(shared.where(F.col("count") >= STAR_MATCHES).select("a", "b"), "star-pairs")


def _between_groups(tokens: DataFrame) -> DataFrame:
    """The ``tokens`` (a, group, rare, place, token) that documents of different groups hold.

    Few documents hold a rare shingle, so its rows are compared where they meet.
    Any number may hold a frequent one; those are aggregated first.
    """
    holders = Window.partitionBy("token")
    rare = tokens.where("place < rare").drop("rare").withColumns({"low": F.min("group").over(holders), "high": F.max("group").over(holders)})
    common = tokens.where("place >= rare").drop("rare")
    ends = common.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return rare.where("low < high").select("a", "place", "token").unionAll(
        common.join(ends.select("token"), "token").select("a", "place", "token"))


def _prefix_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """(a, b): classes of different groups that share enough of their prefixes.

    Sets of n and m shingles that are similar enough have a known least overlap,
    so each can miss at most the rest, and the part of the prefixes beyond that
    must be shared. Documents with fewer shingles known to other groups than a
    partner of some size would need are not paired with it at all. If ``least``
    must be shared, the first few matches lie early in both prefixes, among rare
    shingles; pairs are sought there and then counted over the whole prefixes.
    """
    tokens = rows.select("a", "group", "rare", F.posexplode("prefix").alias("place", "token"))
    ranked = F.sort_array(F.collect_list(F.struct("place", "token")))
    known = _between_groups(tokens).groupBy("a").agg(ranked.getField("token").alias("known"))
    # No partner demands fewer matches than the lowest demand, or than the smallest partner has to share.
    smallest = F.ceil(percent * F.ceil(percent * F.col("n") / 100) / 100)
    sizes = rows.select("a", "group", "n", (F.col("n") - F.size("prefix")).alias("rest"),
                        F.least(F.lit(int(MATCHES[0])), smallest).alias("fewest"))
    near = stage(known.join(sizes, "a").where(F.size("known") >= F.col("fewest")), "shared-shingles")

    def reach(least: Column, size: Column) -> Column:
        """How many of ``size`` shared shingles surely hold the first matches, if ``least`` match in all."""
        return size - least + F.least(least, F.lit(FIRST_MATCHES))

    side = near.select("a", "group", "n", "rest", F.size("known").alias("s"), "fewest", F.posexplode("known").alias("place", "token"))
    side = side.where(F.col("place") < reach(F.col("fewest"), F.col("s"))).drop("fewest")
    other = side.toDF(*[f"{c}_b" for c in side.columns]).withColumnRenamed("a_b", "b")
    # The smaller set of a pair must hold what two sets of its size have to share. Many texts of one template differ by more,
    # so none of them is the smaller one and they never meet.
    side = side.where(F.col("s") + F.col("rest") >= F.ceil(2 * percent * F.col("n") / (100 + percent)))
    least = F.ceil(percent * (F.col("n") + F.col("n_b")) / (100 + percent)) - F.greatest("rest", "rest_b")
    fits = (percent * F.greatest("n", "n_b") <= 100 * F.least("n", "n_b")) & (F.least("s", "s_b") >= least)
    inside = (F.col("place") < reach(least, F.col("s"))) & (F.col("place_b") < reach(least, F.col("s_b")))
    shared = side.join(other, (F.col("token") == F.col("token_b")) & (F.struct("n", "a") < F.struct("n_b", "b")) & (F.col("group") != F.col("group_b")) & fits & inside)
    first = shared.groupBy("a", "b", least.alias("least")).count().where(F.col("count") >= F.least("least", F.lit(FIRST_MATCHES)))
    lists = near.select("a", "known")
    both = first.join(lists, "a").join(lists.toDF("b", "known_b"), "b")
    return stage(both.where(F.size(F.array_intersect("known", "known_b")) >= F.col("least")).select("a", "b"), "prefix-pairs")


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    Two texts are linked if their sets of ``width``-word shingles overlap by at
    least ``percent`` of their union; component_id is the smallest key that links
    lead to, the row's own included. Null, empty and blank texts have no shingles
    and no links, nor do rows without a key, whose component is null.
    """
    plain = take(docs, key, text).toDF("key", "text")
    base = stage(_signatures(plain, width), "signatures")
    classes = stage(base.where("n_shingles > 0 AND key IS NOT NULL").groupBy(F.col("class").alias("a")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("key").alias("key"), F.max("lowest").alias("lowest")), "classes")
    stars = _verified(_star_pairs(classes), classes, plain, width, percent)
    groups = stage(connected_components(stars), "star-groups")

    whole = plain.where("key IS NOT NULL")
    prefixes = stage(_prefixes(whole, _frequent(whole, width), width, percent).where("n > 0"), "prefixes")
    links = _verified(_prefix_pairs(_with_groups(prefixes, classes, groups), percent), classes, plain, width, percent)

    roots = connected_components(stars.unionAll(links)).toDF("a", "root")
    linked = stage(classes.join(roots, "a", "left").select("a", "key", F.coalesce("root", "a").alias("root")), "classes")
    first = linked.groupBy("root").agg(F.min("key").alias("component_id"))
    found = linked.join(first, "root").select(F.col("a").alias("class"), "component_id")
    return base.join(found, "class", "left").select(
        F.col("key").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("key").isNotNull(), F.col("component_id"))).otherwise(F.col("key")).alias("component_id"))
