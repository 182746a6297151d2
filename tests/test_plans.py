"""Physical plan shapes the jobs rely on at scale."""

import datetime as dt

from taskgrid import jobs
from taskgrid.operators.metrics import dashboard_counters
from taskgrid.operators.ordering import top_k
from taskgrid.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_equality_and_date_filters_reach_the_scan(spark, sf001):
    plan = _formatted(jobs.overdue_tasks(spark, sf001))
    assert "PushedFilters" in plan and "LessThan(due_date" in plan and "IsNotNull(status)" in plan


def test_counters_scan_only_the_columns_they_use(spark, sf001):
    plan = _formatted(dashboard_counters(read_table(spark, sf001, "tasks"), dt.date(2025, 3, 17)))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "title" not in read_schema and "description" not in read_schema
    tree = plan.split("\n\n")[0]
    assert tree.count("HashAggregate") == 2 and tree.count("Exchange") == 1


def test_top_k_is_not_a_full_sort(spark, sf001):
    plan = _formatted(top_k(read_table(spark, sf001, "tasks"), 5))
    assert "TakeOrderedAndProject" in plan


def test_no_python_udfs_in_the_task_jobs(spark, sf001):
    for name in ("dashboard_counters", "overdue_queue", "search_tasks", "clean_text", "task_cards"):
        plan = _formatted(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_replay_scan_windows_are_keyed_by_id_and_seq_block(spark, sf001):
    from taskgrid.operators.changes import apply_changes

    plan = _formatted(apply_changes(read_table(spark, sf001, "tasks"), read_table(spark, sf001, "task_changes")))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(id" in line]
    assert windows, "the replay has a window over the log"
    assert any("_blk" in line for line in windows)
    tree = plan.split("\n\n")[0]
    assert "CartesianProduct" not in tree and "BroadcastNestedLoopJoin" not in tree
