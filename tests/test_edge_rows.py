"""Hand-worked answers on twelve invented rows covering every rule's corner."""

import pytest
from edge_rows import AS_OF, edge_tasks
from pyspark.sql import functions as F

from taskgrid.operators import cards, metrics
from taskgrid.operators.filters import (
    InvalidSearchPattern,
    WorklistFilter,
    due_on,
    due_within,
    equals_filter,
    follow_up_on,
    overdue,
    search,
)
from taskgrid.operators.ordering import order_worklist, top_k
from taskgrid.operators.repair import repair_tasks
from taskgrid.plans import views


@pytest.fixture(scope="module")
def tasks(spark):
    return edge_tasks(spark)


def ordered_ids(df):
    return [r["id"] for r in order_worklist(df).orderBy("position").collect()]


def test_worklist_order(tasks):
    assert ordered_ids(tasks) == [6, 1, 11, 10, 7, 2, 5, 3, 12, 4, 8, 9]


def test_top_k_is_a_prefix_of_the_order(tasks):
    assert [r["id"] for r in top_k(tasks, 4).orderBy("position").collect()] == [6, 1, 11, 10]


def test_four_meanings_of_active(tasks):
    row = cards.status_classes(tasks).agg(
        *[F.count_if(c).alias(c) for c in ("open_sql", "open_or_null", "open_listed", "not_completed")]
    ).first()
    assert tuple(row) == (9, 10, 8, 11)


def test_filters(tasks):
    assert ordered_ids(tasks.where(equals_filter("assigned_to", "Ana"))) == [1]
    assert equals_filter("status", "All") is None and equals_filter("status", "") is None
    assert ordered_ids(tasks.where(due_on(AS_OF))) == [2, 5]
    assert ordered_ids(tasks.where(follow_up_on(AS_OF))) == [2, 5, 9]
    assert ordered_ids(tasks.where(overdue(AS_OF))) == [1, 11, 12, 8]
    assert ordered_ids(tasks.where(due_within(AS_OF, 7))) == [2, 3]
    assert tasks.where(overdue(AS_OF) & due_within(AS_OF, 7)).isEmpty()


def test_days_late_and_overdue_flag(tasks):
    late = views.overdue_queue(tasks, AS_OF).orderBy("position").collect()
    assert [r["days_late"] for r in late] == [5, 5, 15, 10]
    flags = cards.overdue_flags(tasks, AS_OF).join(tasks, "id")
    ordered = order_worklist(flags, columns=("id", "priority", "due_date", "overdue")).orderBy("position").collect()
    flagged = [r["id"] for r in ordered if r["overdue"]]
    assert flagged == [1, 11, 7, 12, 8]


def test_search(tasks):
    assert ordered_ids(tasks.where(search("INVOICE"))) == [1, 11, 5]
    assert ordered_ids(tasks.where(search("5.0"))) == [3, 4]
    assert ordered_ids(tasks.where(search("5.0", regex=False))) == [3]
    assert ordered_ids(tasks.where(search("(", regex=False))) == [2]
    with pytest.raises(InvalidSearchPattern):
        search("(")


def test_dashboard_counters(tasks):
    row = metrics.dashboard_counters(tasks, AS_OF).first().asDict()
    assert row == dict(total=12, pending=10, completed=1, overdue=5, high_pri=5, due_today=1, due_week=2,
                       follow_today=2)


def test_dashboard_counters_of_empty_table_are_zeros(tasks):
    rows = metrics.dashboard_counters(tasks.limit(0), AS_OF).collect()
    assert len(rows) == 1 and all(v == 0 for v in rows[0])


def test_active_by_department(tasks):
    rows = metrics.active_by_department(tasks).orderBy("position").collect()
    assert [(r["department"], r["active_tasks"]) for r in rows] == [
        ("Accounts", 2), ("VAT / Tax", 2), ("", 1), ("License / Renewal", 1), ("Management Approval", 1)]


def test_assignee_list(tasks):
    rows = metrics.assignee_list(tasks).orderBy("position").collect()
    assert [r["assigned_to"] for r in rows] == [" Ana ", "All", "Ana", "Ben", "Invoice desk", "Zoë", "ana"]


def test_views(tasks):
    assert [r["id"] for r in views.approval_queue(tasks, AS_OF).collect()] == [9]
    assert [r["id"] for r in views.completed_report(tasks).collect()] == [5]
    assert [r["id"] for r in views.pending_report(tasks).orderBy("position").collect()] == [3, 4, 9]


def test_cards_use_placeholders_and_keep_whitespace(tasks):
    rows = {r["id"]: r for r in views.task_cards(tasks, AS_OF).collect()}
    assert rows[6]["assigned_to"] == "—" and rows[7]["assigned_to"] == "—"
    assert rows[8]["assigned_to"] == "\t"
    assert rows[10]["department"] == "—" and rows[12]["department"] == "—"
    assert rows[9]["due_date"] == "—" and rows[9]["priority"] is None
    assert rows[8]["attention"] == "Overdue" and rows[9]["attention"] == "Neutral"
    assert rows[2]["attention"] == "High"


def test_column_widths(tasks):
    widths = {r["column_name"]: r["width"] for r in metrics.column_widths(tasks).collect()}
    assert widths["id"] == 6 and widths["title"] == 26 and widths["follow_up_date"] == 18
    assert widths["remarks"] == 40


def test_repair(tasks):
    rows = repair_tasks(tasks, AS_OF)
    repaired = ordered_ids(rows.where("repaired").select("id").join(tasks, "id"))
    assert repaired == [10, 7, 12, 8, 9]
    r9 = rows.where("id = 9").first()
    assert r9["start_date"] == AS_OF and r9["due_date"] == AS_OF and r9["priority"] == "Medium"
    assert rows.where("description IS NULL OR remarks IS NULL OR assigned_to IS NULL").isEmpty()


def test_worklist_spec_combines_filters(tasks):
    spec = WorklistFilter(search="invoice", status="In Progress")
    assert [r["id"] for r in views.worklist(tasks, spec, AS_OF).orderBy("position").collect()] == [1, 11]
    off = WorklistFilter(status="All", priority="", department=None)
    assert views.worklist(tasks, off, AS_OF).count() == 12
