"""Row proofs against a tree that is built node by node."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablewright.llm import merkle


def joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root and, for each leaf, the digest of its siblings level by level."""
    found: list[list[str]] = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for _, below in run:
                for i in below:
                    found[i] += [digest for digest, others in run if others is not below]
            above.append((joined([digest for digest, _ in run]), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], found


@pytest.mark.parametrize("storey", [1, 3])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, storey):
    monkeypatch.setattr(merkle, "STOREY", storey)
    monkeypatch.setattr(merkle, "RUN", 16**storey)
    sizes = {None: 1, "": 17, "a": 273, "b": 16, "ä": 40}
    rows = [(group, i, f"text {i}" if i % 7 else None) for group, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "source string, id long, text string")
    leaves = docs.select("source", "id", merkle.row_digest(F.col("id"), F.col("text")).alias("leaf"))
    proofs = merkle.prove_rows(leaves, "source", "id", "leaf")
    got = {(r.source, r.id): r for r in merkle.fold_paths(proofs.withColumn("siblings", F.col("path.siblings")), "leaf").collect()}

    def leaf(row: tuple) -> str:
        return joined(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[1:]])

    trees = {group: plain_tree([leaf(r) for r in rows if r[0] == group]) for group in sizes}
    root, tops = plain_tree([trees[group][0] for group in sizes])
    assert len(got) == len(rows)
    for (group, (subroot, paths)), top in zip(trees.items(), tops):
        for i, path in enumerate(paths):
            row = got[group, i]
            assert b"".join(row.siblings).hex() == "".join(path + top)
            assert (row.subroot.hex(), row.root.hex(), row.folded_root.hex()) == (subroot, root, root)


def test_log_places_follow_from_sizes():
    leaves = [bytes([i // 256, i % 256]) * 16 for i in range(300)]
    log = merkle.append_log(leaves, 3)
    assert [log[merkle.position(0, i, 300, 3) * 32 :][:32] for i in range(300)] == leaves
    assert log[merkle.position(3, 0, 300, 3) * 32 :] == log[-32:]
    second = log[merkle.position(1, 18, 300, 3) * 32 :][:32]
    assert second == merkle.parent(b"".join(leaves[288:]))


def test_a_changed_row_or_sibling_leads_elsewhere(spark):
    docs = spark.createDataFrame([("a", i % 3, f"t{i % 3}") for i in range(40)], "source string, id long, text string")
    leaves = docs.select("source", "id", merkle.row_digest(F.col("text")).alias("leaf"), merkle.row_digest(F.upper("text")).alias("changed"))
    proofs = merkle.prove_rows(leaves, "source", "id", "leaf", ("changed",))
    assert merkle.fold_paths(proofs, "leaf").where("folded_root = root").count() == 40
    assert merkle.fold_paths(proofs, "changed").where("folded_root = root").count() == 0
    assert merkle.prove_rows(leaves.limit(0), "source", "id", "leaf").count() == 0
