"""Properties of the change operators and the audits, on rows the tests build."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators import changes, integrity

ROW = st.tuples(st.integers(min_value=1, max_value=50), st.one_of(st.none(), st.integers(-5, 5)))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(ROW, max_size=30))
def test_update_keeps_rows_and_schema(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, v int")
    out = changes.update_where(df, F.col("v") > 0, {"v": F.col("v") * 10})
    assert out.schema == df.schema
    got = sorted(out.collect(), key=repr)
    want = sorted([(i, v * 10 if v is not None and v > 0 else v) for i, v in rows], key=repr)
    assert [tuple(r) for r in got] == want


@SETTINGS
@given(rows=st.lists(ROW, max_size=30))
def test_delete_and_kept_rows_make_up_the_input(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, v int")
    kept = changes.delete_where(df, F.col("v") > 0).collect()
    gone = df.where(F.col("v") > 0).collect()
    assert sorted(map(tuple, kept + gone), key=repr) == sorted(rows, key=repr)
    assert all(v is None or v <= 0 for _, v in kept)


@SETTINGS
@given(keys=st.sets(st.integers(0, 10_000), max_size=60), parts=st.integers(1, 7), start=st.integers(1, 1000))
def test_assign_ids_is_consecutive_and_independent_of_partitioning(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "src bigint").repartition(parts)
    out = changes.assign_ids(df.withColumn("id", F.lit(None).cast("bigint")), ["src"], start).collect()
    pairs = sorted((r.src, r.id) for r in out)
    assert [i for _, i in pairs] == list(range(start, start + len(keys)))


def test_update_matched_changes_a_row_once(spark):
    target = spark.createDataFrame([(1, 30), (2, 40)], "id bigint, age int")
    keys = spark.createDataFrame([(1,), (1,), (None,)], "id bigint")
    out = {r.id: r.age for r in changes.update_matched(target, keys, "id", {"age": F.col("age") + 10}).collect()}
    assert out == {1: 40, 2: 40}


def test_delete_unmatched_with_condition(spark):
    target = spark.createDataFrame([(1, "Anna"), (2, "Bo"), (3, "Carl"), (3, "Carl"), (4, None)],
                                   "id bigint, name string")
    child = spark.createDataFrame([(1,), (1,), (99,)], "ref bigint")
    out = changes.delete_unmatched(target, child, on="id", child_on="ref", cond=F.char_length("name") > 3)
    assert sorted(r.id for r in out.collect()) == [1, 2, 4]


def test_audits_find_exactly_the_planted_violations(spark):
    # Made-up rows with planted problems.
    users = spark.createDataFrame([(1, "ann", "F"), (2, "ANN", "M"), (3, "Änn ", "M"), (4, None, "x"),
                                   (5, "bob", "FF"), (5, "bob", "FF"), (None, "cy", "F")],
                                  "id bigint, username string, gender string")
    nulls = {(r.column_name, r.null_count) for r in integrity.required_nulls(users, "u", ["id", "username"]).collect()}
    assert nulls == {("id", 1), ("username", 1)}
    long_ = {(r.row_id, r.column_name) for r in integrity.text_lengths(users, "u", {"gender": 1}).collect()}
    assert long_ == {(5, "gender")}
    keys = {(r.id, r.rows) for r in integrity.key_violations(users, "u").collect()}
    assert keys == {(5, 2), (None, 1)}
    dup = sorted(tuple(r) for r in integrity.unique_ci_violations(users, "username").collect())
    assert dup == [("ANN", 2, 1), ("bob", 2, 5)]
    child = spark.createDataFrame([(1,), (7,), (7,), (None,)], "user_id bigint")
    missing = [tuple(r) for r in integrity.reference_violations(child, "c", "user_id", users).collect()]
    assert missing == [("c", "user_id", 7, 2)]


def test_self_reference_roots_are_not_violations(spark):
    emp = spark.createDataFrame([(1, None), (2, 1), (3, 9)], "id bigint, manager_id bigint")
    assert [r.id for r in integrity.self_reference_violations(emp, "manager_id").collect()] == [3]


def test_update_by_child_count_counts_non_null_children(spark):
    coaches = spark.createDataFrame([(1, 0), (2, 0), (3, 0)], "id bigint, level int")
    links = spark.createDataFrame([(None, 1), (5, 2), (6, 2), (7, 3)], "player_id bigint, coach_id bigint")
    out = changes.update_by_child_count(coaches, links, "id", "coach_id", 1, {"level": F.col("level") + 1},
                                        counted="player_id")
    assert {r.id: r.level for r in out.collect()} == {1: 0, 2: 1, 3: 1}
    two = changes.update_by_child_count(coaches, links, "id", "coach_id", 2, {"level": F.col("level") + 1})
    assert {r.id: r.level for r in two.collect()} == {1: 0, 2: 1, 3: 0}


def test_composite_key_violations(spark):
    links = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 3)], "product_id bigint, store_id bigint")
    bad = {tuple(r) for r in integrity.key_violations(links, "ps", ["product_id", "store_id"]).collect()}
    assert bad == {("ps", 1, 1, 2), ("ps", None, 3, 1)}
