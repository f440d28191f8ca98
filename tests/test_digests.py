"""Snapshots compared by range checksums, against a plain comparison of every row."""

import datetime as dt
import random

from sluice.operators.digests import changes_by_digests


def test_changes_equal_a_full_comparison_and_quiet_ranges_are_skipped(spark):
    rng = random.Random(3)
    state, days = {i: (f"p{i}", i) for i in range(-50, 3000)}, {}
    for day in range(1, 6):
        if day != 3:  # on one day nothing changes
            for i in rng.sample(sorted(state), 12):
                state[i] = rng.choice([(None, i), (f"p{i}", None), (state[i][0], (state[i][1] or 0) + 1)])
            del state[rng.choice(sorted(state))]
            state[5000 + 100 * day] = ("new", day)
        days[dt.date(2026, 1, day)] = dict(state)
    rows = [(d, i, *v) for d, s in days.items() for i, v in s.items()] + [(dt.date(2026, 1, 2), None, "no key", 1)]
    snapshots = spark.createDataFrame(rows, "day date, id bigint, name string, stock int").repartition(5)
    changes, compared = changes_by_digests(snapshots, "day", "id", ["name", "stock"])
    expected, dates = set(), sorted(days)
    for old, new in zip(dates, dates[1:]):
        for i in days[old].keys() | days[new].keys():
            a, b = days[old].get(i), days[new].get(i)
            if a != b:
                expected.add((old, new, i, "c" if a is None else "d" if b is None else "u", *(a or (None, None)), *(b or (None, None))))
    found = [tuple(r) for r in changes.select("old", "new", "id", "op", "old_name", "old_stock", "new_name", "new_stock").collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    read = {r["old"]: r["rows_compared"] for r in compared.collect()}
    assert set(read) == {dates[0], dates[2], dates[3]} and max(read.values()) <= 2 * 16 * 14


def test_an_empty_table_and_a_single_snapshot_have_no_changes(spark):
    one = spark.createDataFrame([(dt.date(2026, 1, 1), 1, "a")], "day date, id bigint, name string")
    for rows in (one, one.limit(0)):
        changes, compared = changes_by_digests(rows, "day", "id", ["name"])
        assert changes.count() == compared.count() == 0
