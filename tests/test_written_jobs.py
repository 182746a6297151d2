"""Jobs that write: commit records, reruns, file names and read-back."""

import os
import tempfile

from pyspark.sql import functions as F

from taskgrid import jobs
from taskgrid.plans import views
from taskgrid.plans.pages import follow_up_page
from taskgrid.sources import snapshots
from taskgrid.sources.tables import read_table


def test_nightly_refresh_rerun_applies_nothing_twice(spark, sf001):
    out = tempfile.mkdtemp(prefix="nightly-")
    first = {r["name"]: r["rows"] for r in jobs.nightly_refresh(spark, sf001, out_dir=out).collect()}
    snap = os.path.join(out, "snapshot", "2025-03-17")
    meta = snapshots.read_meta(spark, snap)
    assert meta["max_seq"] == read_table(spark, sf001, "task_changes").agg(F.max("seq")).first()[0]
    second = {r["name"]: r["rows"] for r in jobs.nightly_refresh(spark, sf001, out_dir=out).collect()}
    assert first == second
    assert set(first) == {"snapshot", "dashboard_counters", "top_overdue", "top_due_today", "active_by_department",
                          "follow_up_queue", "overdue_queue", "approval_queue", "office_tasks", "completed_tasks",
                          "pending_tasks"}


def test_add_tasks_stores_the_next_unused_id(spark, sf001):
    out = tempfile.mkdtemp(prefix="add-")
    table = jobs.add_tasks(spark, sf001, out_dir=out)
    meta = snapshots.read_meta(spark, snapshots.version_path(out, 1))
    assert meta["next_id"] == table.agg(F.max("id")).first()[0] + 1
    assert spark.read.parquet(os.path.join(out, "quarantine")).where(F.col("reject_reason").isNull()).isEmpty()


def test_reports_are_named_by_report_and_day_and_read_back(spark, sf001):
    out = tempfile.mkdtemp(prefix="reports-")
    rows = {r["report"]: (r["file_stem"], r["rows"]) for r in jobs.reports_export(spark, sf001, out_dir=out).collect()}
    assert rows["pending_tasks"][0] == "pending_tasks_2025-03-17"
    for report, (stem, n) in rows.items():
        assert os.path.isdir(os.path.join(out, stem))
        assert os.path.isdir(os.path.join(out, stem + "_widths"))
    tasks = read_table(spark, sf001, "tasks")
    assert rows["completed_tasks"][1] == tasks.where(F.col("status") == "Completed").count()


def test_follow_up_page_lists_equal_the_single_lists(spark, sf001):
    tasks = read_table(spark, sf001, "tasks")
    page = follow_up_page(tasks, jobs.DEFAULT_AS_OF).panels
    pairs = [("follow_up_today", views.follow_up_queue), ("overdue", views.overdue_queue),
             ("approvals", views.approval_queue)]
    for name, single in pairs:
        assert sorted(map(tuple, page[name].collect())) == sorted(map(tuple, single(tasks, jobs.DEFAULT_AS_OF).collect()))
