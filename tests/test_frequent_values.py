"""Frequent values and distinct counts from sketches against exact counts."""

from collections import Counter

import pytest

from tickertone.operators.profile import frequent_values
from tickertone.plans import profile as PF
from tickertone.sources.tables import read_table


@pytest.mark.parametrize("dataset,share", [("small", 0.001), ("odd", 0.001), ("small", 0.02)])
def test_stated_bounds_hold_whatever_the_partitions(spark, request, dataset, share):
    folder = request.getfixturevalue(dataset)
    columns = [c for c in PF.TEXT if c != "is_video"]
    rows = read_table(spark, folder, "submissions").select(*columns)
    exact = {c: Counter(r[c] for r in rows.collect() if r[c] is not None) for c in columns}
    for frame in (rows, rows.repartition(7)):
        found = frequent_values(frame, columns, share).collect()
        for column in columns:
            n = sum(exact[column].values())
            own = [r for r in found if r.column == column]
            assert all(r["count"] == n and abs(r.unique - len(exact[column])) <= 0.05 * len(exact[column]) for r in own)
            listed = {r.value: r.freq for r in own if r.freq is not None}
            assert listed == {v: k for v, k in exact[column].items() if k >= share * n}
            assert len(own) == max(1, len(listed))


def test_columns_of_nulls_and_empty_tables(spark):
    frame = spark.createDataFrame([(None, ""), (None, ""), (None, "x")], "a string, b string")
    assert sorted(map(tuple, frequent_values(frame, ["a", "b"], 0.5).collect())) == [("a", None, 0, 0, None), ("b", "", 3, 2, 2)]
    assert frequent_values(frame.limit(0), ["a"], 0.5).collect()[0]["count"] == 0
    with pytest.raises(ValueError):
        frequent_values(frame, ["a"], 0.0)
