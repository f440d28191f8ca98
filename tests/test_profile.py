"""Profiling jobs and lag trends against plain Python, and the two-lane totals against SQL."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations
from statistics import median

import pytest

from sluice.operators import profile
from sluice.operators.profile import feature_drift, keys_and_dependencies
from sluice.operators.topics import catch_up
from sluice.plans import events, ml
from sluice.sources.topics import TOPIC_SCHEMA
from tests.oracle import assert_same

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_two_lane_totals_match_sql(spark, data_root, folder):
    assert_same(events.event_totals_two_lanes(spark, f"{data_root}/{folder}"), events.EVENT_TOTALS_TWO_LANES_SQL, f"{data_root}/{folder}")


def test_finished_days_move_to_the_batch_lane(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    events.event_totals_two_lanes(spark, tables, "2026-03-20", scratch)
    got = events.event_totals_two_lanes(spark, tables, root=scratch).collect()
    assert set(map(tuple, got)) == {tuple(r) for r in events.event_totals_two_lanes(spark, tables).collect()}


def _plain_rules(names, rows):
    rows = set(rows)
    count = lambda cols: len({tuple(r[names.index(c)] for c in cols) for r in rows})
    sets = [c for k in range(len(names) + 1) for c in combinations(names, k)]
    keys = [s for s in sets if count(s) == len(rows)]
    found = {("key", ",".join(s), None) for s in keys if not any(set(k) < set(s) for k in keys)}
    for b in names:
        by = [s for s in sets if b not in s and count(s) == count([*s, b])]
        found |= {("dependency", ",".join(s), b) for s in by if not any(set(a) < set(s) for a in by)}
    return found


def test_keys_and_dependencies_match_every_subset(spark):
    rng = random.Random(6)
    names = ["a", "b", "c", "d", "e"]
    for n in (0, 1, 2, 9, 40, 300):
        rows = [(i // 2, i // 6, rng.choice([None, 1, 2]), 7, rng.randrange(20)) for i in range(n)]
        rows += rows[:3]
        table = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in names))
        assert {tuple(r) for r in keys_and_dependencies(table).collect()} == _plain_rules(names, rows), n


def test_few_column_sets_are_tested_on_the_whole_table(spark, monkeypatch):
    """Made-up loads: each code has one day but for a single row, and few ids repeat."""
    rng = random.Random(3)
    names = ["id", "code", "day", "user", "kind", "amount"]
    rows = [(i - i % 50 // 49, i // 20, i // 400, rng.randrange(900), rng.randrange(5), rng.randrange(300)) for i in range(20000)]
    rows[12345] = (12345, 617, 3, *rows[12345][3:])
    tested, search = [], profile._agreements
    monkeypatch.setattr(profile, "PART_ROWS", 2000)
    monkeypatch.setattr(profile, "_agreements", lambda table, columns, sets: tested.append(table.count() * len(sets)) or search(table, columns, sets))
    got = keys_and_dependencies(spark.createDataFrame(rows, ", ".join(f"{c} long" for c in names)))
    assert {tuple(r) for r in got.collect()} == _plain_rules(names, rows)
    large = sum(n for n in tested if n >= len(rows))
    assert large <= 12 * len(rows), tested


def test_drift_is_the_exact_distance(spark, data_root):
    tables = f"{data_root}/odd"
    old, new = (spark.read.parquet(f"{tables}/{t}.parquet").collect() for t in ("house_prices", "new_houses"))
    for row in ml.house_feature_drift(spark, tables).collect():
        a, b = ([r[row["feature"]] for r in t if r[row["feature"]] is not None] for t in (old, new))
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        want = max(abs(share(a, x) - share(b, x)) for x in {*a, *b})
        assert row["train_rows"] == len(a) and row["new_rows"] == len(b) and row["distance"] == pytest.approx(want)
        assert row["drifted"] == (want > 1.36 * ((len(a) + len(b)) / (len(a) * len(b))) ** 0.5)
    one = spark.createDataFrame([(1,), (None,)], "x int")
    assert tuple(feature_drift(one, one.filter("x is null"), ["x"]).first()) == ("x", 1, 0, None, None)


def test_lag_trend_matches_plain_python(spark):
    """Made-up commits of a group that catches up, one that is stuck, and one on a topic that begins later."""
    at = lambda h, m=0: dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(hours=h, minutes=m)
    records = [(None, None, "t", 0, 10 * h + k, at(h, k), 0) for h in range(2, 30) for k in range(3)] + [(None, None, "late", 1, 5, at(12), 0)]
    commits = [("fast", "t", 0, 14 * h, at(h, 30)) for h in range(4, 25) if h % 5] + [("stuck", "t", 0, 3, at(9)), ("early", "late", 1, 0, at(1)), ("new", "t", 0, 280, at(29, 59)), ("ahead", "none", 0, 1, at(3))]
    got = {r["group_id"]: tuple(r)[1:] for r in catch_up(spark.createDataFrame(records, TOPIC_SCHEMA), spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")).collect()}
    points = defaultdict(list)
    for group, topic, partition in {c[:3] for c in commits}:
        first = min(c[4] for c in commits if c[0] == group)
        for h in range(30):
            ends = [r[4] + 1 for r in records if r[2:4] == (topic, partition) and r[5] < at(h + 1)]
            done = [c[3] for c in commits if c[0] == group and c[4] < at(h + 1)]
            if at(h + 1) > first and ends:
                points[group].append((h, max(ends) - max(done), topic, partition))
    assert got.keys() == points.keys() == {"fast", "stuck", "early", "new"}
    for group, known in points.items():
        slopes = [(b[1] - a[1]) / (b[0] - a[0]) for a, b in combinations(known, 2)]
        slope, (hour, lag, topic, partition) = median(slopes) if slopes else None, known[-1]
        left = 0 if lag <= 0 else lag / -slope if slope is not None and slope < 0 else None
        row = got[group]
        assert row[:3] == (topic, partition, len(known)) and row[3].replace(tzinfo=UTC) == at(hour) and row[4] == lag
        assert row[5] == pytest.approx(slope) and row[6] == pytest.approx(left)


def test_lag_trend_over_the_tables(spark, data_root):
    rows = events.consumer_catch_up(spark, f"{data_root}/odd").collect()
    assert rows and all(r["points"] > 1 for r in rows)


def test_filters_on_user_or_hour_skip_most_files(spark, data_root):
    rows = events.events_filter_layout(spark, f"{data_root}/sf0.01").collect()
    decoded = events.events_decode(spark, f"{data_root}/sf0.01").collect()
    assert sorted(tuple(r)[:2] for r in rows) == sorted(tuple(r)[:2] for r in decoded)
    files = {r["file"] for r in rows}
    assert len(files) >= 64
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    for column, unit in (("user_id", lambda u: u), ("event_time", hour)):
        ranges, sizes = defaultdict(list), defaultdict(int)
        for r in rows:
            if r[column] is not None:
                ranges[r["file"]].append(r[column])
                sizes[unit(r[column])] += 1
        ends = [(unit(min(v)), max(v)) for v in ranges.values()]
        for value, n in sizes.items():
            assert n * 5 >= len(rows) or 2 * sum(a <= value <= b for a, b in ends) < len(files), value
