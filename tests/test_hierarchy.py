"""Climbing hierarchies and rolling sums up, on trees worked out row by row."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from tablewright.operators import commit as commits
from tablewright.stores import payroll
from tablewright.stores.specs import STAFF


def staff(spark, rows):
    """(id, manager_id, salary) as employee rows."""
    return spark.createDataFrame([(i, "A", None, "B", s, None, m) for i, m, s in rows], STAFF.schema)


def plain_roll_up(rows):
    """Follow every chain of managers step by step."""
    manager, pay = {i: m for i, m, _ in rows}, {i: s for i, _, s in rows}
    found = {}
    for i in manager:
        chain = [i]
        while manager.get(chain[-1]) is not None and len(chain) <= len(rows):
            chain.append(manager[chain[-1]])
        if len(chain) > len(rows) or chain[-1] not in manager:
            continue
        found.setdefault(i, [0, 0, None])[0] = len(chain) - 1
        for above in chain:
            entry = found.setdefault(above, [0, 0, None])
            entry[1] += above != i
            if pay[i] is not None:
                entry[2] = pay[i] + (entry[2] or 0)
    return {i: tuple(v) for i, v in found.items()}


def as_dict(df):
    return {r.employee_id: (r.level, r.staff, r.payroll) for r in df.collect()}


@pytest.mark.parametrize("depth", [1, 2, 40])
def test_payroll_equals_a_walk_up_every_chain(spark, tmp_path, depth):
    draw = random.Random(depth)
    ids = draw.sample(range(1, 1000), 120)
    rows = [(i, None if n % depth == 0 else ids[n - 1] if n % 3 else ids[n - n % depth], draw.choice([None, Decimal(n)])) for n, i in enumerate(ids)]
    # Somebody below an unknown manager, a circle of three with somebody below it, and one who manages themselves.
    rows += [(2001, 9999, Decimal(1)), (2002, 2001, None), (2010, 2011, Decimal(1)), (2011, 2012, None), (2012, 2010, None), (2013, 2010, None), (2020, 2020, None)]
    out = str(tmp_path / "payroll")
    assert as_dict(payroll.roll_up(spark, staff(spark, rows), out)) == plain_roll_up(rows)
    reasons = {r.employee_id: r.reason for r in commits.read_committed(spark, out, "_quarantine").collect()}
    assert reasons == {**dict.fromkeys((2001, 2002), "a manager is unknown"), **dict.fromkeys((2010, 2011, 2012, 2013, 2020), "managers run in a circle")}


def test_the_number_of_rounds_grows_with_the_logarithm_of_the_depth(spark, tmp_path):
    out = tmp_path / "deep"
    rows = [(i, i - 1 if i else None, Decimal(1)) for i in range(200)]
    found = as_dict(payroll.roll_up(spark, staff(spark, rows), str(out)))
    assert found[0] == (0, 199, 200) and found[199] == (199, 0, 1)
    assert len(list(out.glob("run-*/_rounds/round-*"))) == 1 + 8


def test_nobody_to_pay(spark, tmp_path):
    assert as_dict(payroll.roll_up(spark, staff(spark, []), str(tmp_path / "none"))) == {}
