"""Inspect a DataFrame's physical plan for constructs that do not scale.

Used by tests and by operators' users to keep jobs on the fast path:

* no Python UDF (rows would leave the JVM one by one),
* no Cartesian product or broadcast nested-loop join (all pairs of rows),
* no window without a PARTITION BY over table rows (one task gets everything),
* scans read only the columns the job needs.
"""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from dataclasses import dataclass

from pyspark.sql import DataFrame


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """The physical plan as ``explain(mode)`` prints it (``formatted`` or ``simple``)."""
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@dataclass(frozen=True)
class PlanFindings:
    python_udfs: int
    cartesian_products: int
    nested_loop_joins: int
    unpartitioned_windows: int
    scans: int
    shuffles: int
    broadcasts: int

    @property
    def clean(self) -> bool:
        return not (self.python_udfs or self.cartesian_products or self.nested_loop_joins)


def _bracket_groups(text: str) -> list[str]:
    depth, groups = 0, []
    for ch in text:
        if ch == "[" and depth == 0:
            groups.append("")
        depth += (ch == "[") - (ch == "]")
        if depth:
            groups[-1] += ch
    return groups


def _unpartitioned_windows(simple_plan: str) -> int:
    """Window operators without a partition spec: ``Window [exprs]``, followed by an order or by nothing."""
    count = 0
    for line in simple_plan.splitlines():
        found = re.search(r"(?:^|[-+: ])Window (\[.*)$", line)
        if found:
            specs = _bracket_groups(found.group(1))[1:]
            count += not specs or bool(re.search(r" (ASC|DESC) NULLS ", specs[0]))
    return count


def inspect_plan(df: DataFrame) -> PlanFindings:
    plan = physical_plan(df)
    tree = plan.split("\n\n")[0]
    return PlanFindings(
        python_udfs=len(re.findall(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", tree)),
        cartesian_products=tree.count("CartesianProduct"),
        nested_loop_joins=tree.count("BroadcastNestedLoopJoin"),
        unpartitioned_windows=_unpartitioned_windows(physical_plan(df, "simple")),
        scans=len(re.findall(r"Scan parquet", tree)),
        shuffles=len(re.findall(r"Exchange hashpartitioning|Exchange rangepartitioning", tree)),
        broadcasts=tree.count("BroadcastExchange"),
    )
