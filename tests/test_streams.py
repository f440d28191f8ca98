import datetime as dt
import shutil
from decimal import Decimal

import pytest
from sluice.sources.topics import scan_topic_stream
from sluice.streaming import jobs
from sluice.streaming.runner import run_available
from tests.topic_rows import record, records_df, write_batches


# Events, products and users in this module are made up for the tests.
def _event(off, minute, second=0, event_id=None, user="u1", amount=1.5, etype="click"):
    ts = dt.datetime(2026, 3, 1, 0, minute, second).strftime("%Y-%m-%dT%H:%M:%SZ")
    value = {"event_id": event_id or f"e{off}", "user_id": user, "event_type": etype, "amount": amount,
             "timestamp": ts}
    return record("events", 0, off, value, key=user)


def _stream(spark, folder):
    return scan_topic_stream(spark, folder, max_per_trigger=1)


def test_late_rows_are_dropped_one_batch_after_the_watermark_moves(spark, scratch):
    src = f"{scratch}/topic"
    write_batches(spark, src, [[_event(0, 1), _event(1, 2)], [_event(2, 30)], [_event(3, 3)],
                               [_event(4, 4), _event(5, 31)]])
    run_available(jobs.event_windows(_stream(spark, src), f"{scratch}/sink", f"{scratch}/ckpt"))
    rows = spark.read.parquet(f"{scratch}/sink").collect()
    assert [(r["start"], r["event_count"], r["avg_amount"], r["total_amount"]) for r in rows] == [
        (dt.datetime(2026, 3, 1, 0, 0), 3, Decimal("1.500000"), Decimal("4.50"))]


def test_windows_restart_without_re_emitting(spark, scratch):
    src = f"{scratch}/topic"
    write_batches(spark, src, [[_event(0, 1), _event(1, 2)], [_event(2, 30)]])
    writer = lambda: jobs.event_windows(_stream(spark, src), f"{scratch}/sink", f"{scratch}/ckpt")
    run_available(writer())
    first = spark.read.parquet(f"{scratch}/sink").count()
    run_available(writer())
    assert spark.read.parquet(f"{scratch}/sink").count() == first == 1


def test_archive_restarts_exactly_once(spark, scratch):
    src = f"{scratch}/topic"
    batches = [[_event(i, i) for i in range(3)], [_event(3, 3), _event(4, 4)]]
    write_batches(spark, src, batches)
    run_available(jobs.archive(_stream(spark, src), f"{scratch}/archive", f"{scratch}/ckpt"))
    more = [[_event(5, 5)]]
    write_batches(spark, f"{scratch}/more", more)
    shutil.copy(f"{scratch}/more/batch-0000.parquet", f"{src}/batch-0009.parquet")
    run_available(jobs.archive(_stream(spark, src), f"{scratch}/archive", f"{scratch}/ckpt"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/archive").collect())
    want = sorted(tuple(r) for r in records_df(spark, [r for b in batches + more for r in b]).collect())
    assert got == want


def _product(op, off, pid, price=None):
    after = None if op == "d" else {"id": pid, "name": f"p{pid}", "price": price,
                                    "updated_at": "2026-03-01T00:00:00+02:00"}
    return record("shop.public.products", pid % 3, off,
                  {"before": {"id": pid} if op == "d" else None, "after": after, "op": op, "ts_ms": off})


def _changes():
    out, off = [], 0
    for step in range(6):
        for pid in range(1, 13):
            if step == 0:
                out.append(_product("r", off, pid, 10.0 + pid))
            elif step in (1, 3, 5) and pid % step == 0:
                out.append(_product("u", off, pid, 10.0 + pid + step))
            elif step == 2 and pid % 4 == 0:
                out.append(_product("d", off, pid))
            elif step == 4 and pid % 8 == 0:
                out.append(_product("c", off, pid, 99.0))
            else:
                continue
            off += 1
    return out


def test_dedup_keeps_first_copy_across_batches(spark, scratch):
    src = f"{scratch}/topic"
    write_batches(spark, src, [
        [_event(0, 1, event_id="a"), _event(1, 1, event_id="a"), _event(2, 2, event_id="b")],
        [_event(3, 1, event_id="a"), _event(4, 5, event_id="c")],
        [_event(5, 40, event_id="d")],
        # b's first copy (00:02) is behind the watermark (00:30) by now, so its state has expired and
        # this copy counts as new; e (00:03) is itself behind the watermark and is dropped as late
        [_event(6, 41, event_id="b"), _event(7, 3, event_id="e")],
    ])
    run_available(jobs.dedup_events(_stream(spark, src), f"{scratch}/dedup", f"{scratch}/ckpt"))
    got = sorted((r["event_id"], r["offset"]) for r in jobs.read_dedup_output(spark, f"{scratch}/dedup").collect())
    assert got == [("a", 0), ("b", 2), ("b", 6), ("c", 4), ("d", 5)]


def test_sessions_merge_across_batches(spark, scratch):
    src = f"{scratch}/topic"
    write_batches(spark, src, [
        [_event(0, 0), _event(1, 10)],
        [_event(2, 39, 59)],                    # 29:59 after the last event: same session
        [_event(3, 45), _event(4, 15, user="u2")],
    ])
    run_available(jobs.user_session_stream(_stream(spark, src), f"{scratch}/s", f"{scratch}/ckpt"))
    got = sorted((r["user_id"], r["session_start"].minute, r["events"])
                 for r in jobs.read_sessions(spark, f"{scratch}/s").collect())
    assert got == [("u1", 0, 4), ("u2", 15, 1)]


def test_closed_sessions_leave_the_open_state(spark, scratch):
    src = f"{scratch}/topic"
    write_batches(spark, src, [[_event(0, 0)], [_event(1, 10)], [_event(2, 59)]])
    # 00:00 and 00:10 form one session; at 00:59 (plus a one-batch lag) the watermark closes it
    write_batches(spark, f"{scratch}/later", [[record("events", 0, 3, {
        "event_id": "late", "user_id": "u1", "event_type": "click", "amount": 1,
        "timestamp": "2026-03-01T03:00:00Z"})]])
    shutil.copy(f"{scratch}/later/batch-0000.parquet", f"{src}/batch-0009.parquet")
    run_available(jobs.user_session_stream(_stream(spark, src), f"{scratch}/s", f"{scratch}/ckpt",
                                           delay_seconds=600))
    closed = spark.read.parquet(f"{scratch}/s/closed").select("session_start").collect()
    assert sorted(r[0].minute for r in closed) == [0, 59]
    sessions = sorted((r["session_start"].hour, r["session_start"].minute, r["events"])
                      for r in jobs.read_sessions(spark, f"{scratch}/s").collect())
    assert sessions == [(0, 0, 2), (0, 59, 1), (3, 0, 1)]
