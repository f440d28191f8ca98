"""Physical-plan checks: pushed filters, pruned columns, partial aggregation, no pairwise joins."""

import contextlib
import inspect
import io

import pytest

from sluice.plans import cdc, events, lake, users


def explained(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def plan_of(df) -> str:
    return explained(df, "simple")


def optimized_plan_of(df) -> str:
    text = explained(df, "extended")
    return text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


BATCH_JOBS = [f for m in (lake, events, cdc, users) for name, f in inspect.getmembers(m, inspect.isfunction)
              if f.__module__ == m.__name__ and not name.startswith("_") and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_pairwise_joins(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_topic_filter_and_columns_reach_the_scan(spark, data_root):
    plan = plan_of(cdc.cdc_replica_as_of(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(topic,shop.public.products)" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "change_records" in line)
    assert "key:binary" not in scan and "timestampType" not in scan


def test_snapshot_dates_are_pushed(spark, data_root):
    plan = plan_of(cdc.capture_snapshot_changes(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(snapshot_date,2026-03-30)" in plan and "EqualTo(snapshot_date,2026-03-31)" in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = plan_of(lake.top_products_per_day(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_order_lines_are_aggregated_before_the_join(spark, data_root):
    plan = optimized_plan_of(lake.sales_summary_from_orders(spark, f"{data_root}/sf0.001"))
    join_at = plan.index("Join Inner")
    assert "Aggregate [date" in plan[join_at:]


def test_counts_are_partial_before_shuffles(spark, data_root):
    plan = plan_of(events.user_activity_summary(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan and "partial_sum" in plan
