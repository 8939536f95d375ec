"""Export, erasure and influence of photo-site users, against plain Python. All users are made up."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from tablewright.operators import commit as commits
from tablewright.photos import influence, privacy
from tablewright.photos.specs import TABLES
from tablewright.plans import physical_plan

from .oracle import assert_matches, duck

DAY = dt.datetime(2026, 1, 1)


def site(spark, seed=5, users=30, photos=40):
    draw = random.Random(seed)
    user, photo = (lambda: draw.choice([None, 999, *range(1, users + 1)])), (lambda: draw.choice([None, 999, *range(1, photos + 1)]))
    rows = {
        "photo_users": [(i, f"u{i}", "pw", "e", "F", 30, "cook", "ip") for i in range(1, users + 1)],
        "photo_addresses": [(i, "1 Elm St", None, "Peru", user()) for i in range(30)],
        "photos": [(i, None, DAY, i) for i in range(1, photos + 1)],
        "photo_comments": [(i, None, DAY, photo()) for i in range(60)],
        "photo_likes": [(i, photo(), user()) for i in range(150)],
        "photo_users_photos": [(user(), photo()) for _ in range(45)] * 2,
    }
    return {n: spark.createDataFrame(r, TABLES[n].schema) for n, r in rows.items()}, rows


def test_erased_users_take_their_own_photos_along(spark, tmp_path):
    t, rows = site(spark)
    out = str(tmp_path / "erased")
    requests = spark.createDataFrame([(i,) for i in [*range(1, 16), 3, 999, None]], "user_id long")
    report = {r.table_name: tuple(r)[1:] for r in privacy.erase_users(spark, t, requests, out).collect()}

    gone = set(range(1, 16))
    owners = {}
    for user, photo in rows["photo_users_photos"]:
        owners.setdefault(photo, set()).add(user)
    orphans = {p for p, who in owners.items() if who <= gone and p not in (None, 999)}
    assert orphans
    want = {
        "photo_users": [r for r in rows["photo_users"] if r[0] not in gone],
        "photo_addresses": [r for r in rows["photo_addresses"] if r[4] not in gone],
        "photos": [r for r in rows["photos"] if r[0] not in orphans],
        "photo_comments": [r for r in rows["photo_comments"] if r[3] not in orphans],
        "photo_likes": [r for r in rows["photo_likes"] if r[1] not in orphans and r[2] not in gone],
        "photo_users_photos": [r for r in rows["photo_users_photos"] if r[0] not in gone and r[1] not in orphans],
    }
    after = {n: commits.read_committed(spark, out, n) for n in TABLES}
    for name, kept in want.items():
        assert sorted(map(repr, map(tuple, after[name].collect()))) == sorted(map(repr, kept)), name
        assert report[name] == (len(rows[name]), len(rows[name]) - len(kept), len(kept))
    again = privacy.erase_users(spark, after, requests, str(tmp_path / "again")).collect()
    assert len(again) == 6 and not any(r.rows_deleted for r in again)


def test_a_stopped_erasure_shows_no_table(spark, tmp_path, monkeypatch):
    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(privacy.commits, "commit", stop)
    out = str(tmp_path / "stopped")
    with pytest.raises(InterruptedError):
        privacy.erase_users(spark, site(spark)[0], spark.createDataFrame([(1,)], "user_id long"), out)
    assert commits.is_empty(spark, out)


def test_export_nests_photos_and_comments(spark):
    t, rows = site(spark)
    got = {r.id: r for r in privacy.user_export(t).collect()}
    assert len(got) == 30 and "password" not in got[1]
    for user, row in got.items():
        mine = sorted({p for u, p in rows["photo_users_photos"] if u == user and p not in (None, 999)})
        assert [p.id for p in row.photos] == mine
        assert [[c.id for c in p.comments] for p in row.photos] == [[c[0] for c in rows["photo_comments"] if c[3] == p] for p in mine]
        assert [a.id for a in row.addresses] == [a[0] for a in rows["photo_addresses"] if a[4] == user]
        assert row.liked_photo_ids == sorted({p for _, p, u in rows["photo_likes"] if u == user and p is not None})


def test_export_agrees_with_sql(spark, odd):
    assert_matches(privacy.export_users(spark, odd), duck(odd), privacy.USER_EXPORT)


def test_influence_solves_its_equations(spark, tmp_path):
    t, rows = site(spark)
    known, photos = range(1, 31), range(1, 41)
    pairs = {(fan, idol) for _, p, fan in rows["photo_likes"] for idol, q in rows["photo_users_photos"]
             if p == q and p in photos and fan in known and idol in known and fan != idol}
    score = dict.fromkeys(known, 1 / 30)
    idols = {u: [b for a, b in pairs if a == u] for u in known}
    for _ in range(300):
        idle = sum(score[u] for u in known if not idols[u])
        new = dict.fromkeys(known, 0.15 / 30 + 0.85 * idle / 30)
        for u in known:
            for idol in idols[u]:
                new[idol] += 0.85 * score[u] / len(idols[u])
        score = new
    got = {r.user_id: r for r in influence.influence(spark, t, str(tmp_path / "i")).collect()}
    assert got.keys() == score.keys() and abs(sum(r.score for r in got.values()) - 1) < 1e-9
    for u, r in got.items():
        assert r.fans == sum(b == u for _, b in pairs)
        assert r.score == pytest.approx(score[u], rel=1e-3)


def test_influence_without_users_or_likes(spark, tmp_path):
    t, _ = site(spark)
    none = {n: df.limit(0) for n, df in t.items()}
    assert influence.influence(spark, none, str(tmp_path / "a")).collect() == []
    got = influence.influence(spark, t | {"photo_likes": none["photo_likes"]}, str(tmp_path / "b")).collect()
    assert {(r.fans, round(r.score, 9)) for r in got} == {(0, round(1 / 30, 9))}


def test_influence_deals_out_pairs_once(spark, tmp_path, monkeypatch):
    plans, write = {}, commits.stage

    def keep_plan(df, root, run_id, name):
        plans[name] = physical_plan(df)
        return write(df, root, run_id, name)

    monkeypatch.setattr(influence.commits, "stage", keep_plan)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        influence.influence(spark, site(spark)[0], str(tmp_path / "dealt"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The shares are dealt by fan in every round, the pairs are not.
    assert len(re.findall(r"hashpartitioning\(fan#\d+L, \d+\), ENSURE_REQUIREMENTS", plans["_rounds/1"])) == 1
