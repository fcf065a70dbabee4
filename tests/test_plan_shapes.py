"""Every batch job plans without cartesian products or Python evaluation."""

import contextlib
import io
import os

import pytest

from rill.cli import jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


@pytest.mark.parametrize("name", sorted(jobs()))
def test_plan_has_no_pairs_and_no_python(spark, data_root, name):
    df = jobs()[name](spark, os.path.join(data_root, "sf0.001"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert not [op for op in FORBIDDEN if op in plan]
    if name != "transactions_table_copy":
        assert "ReadSchema" in plan
