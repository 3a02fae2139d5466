"""Selections by id through a filter, on made-up numbers."""

from __future__ import annotations

from clickpulse.llm.bloom import with_ids, without_ids


def test_selections_send_the_filter_once(spark):
    rows = spark.createDataFrame([(i,) for i in [*range(300), 5, 6, None]], "id long")
    ids = spark.createDataFrame([(i,) for i in [*range(0, 300, 5), 5, 5, None]], "id long")
    inside, outside = with_ids(rows, ids, "id"), without_ids(rows, ids, "id")
    assert sorted(r.id for r in inside.collect()) == sorted([*range(0, 300, 5), 5])
    assert sorted(r.id or -1 for r in outside.collect()) == sorted([-1, 6, *(i for i in range(300) if i % 5)])
    for df in (inside, outside):  # a subquery's value would stand in the tasks once for each hash
        assert "scalar-subquery" not in df._jdf.queryExecution().optimizedPlan().toString()
