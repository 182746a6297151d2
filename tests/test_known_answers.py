"""Lists, counts and form rules with answers written out by hand, on invented rows."""

import datetime as dt

import pytest
from edge_rows import AS_OF, edge_tasks

from taskgrid.operators import metrics, submissions
from taskgrid.operators.filters import WorklistFilter, lookup_tasks
from taskgrid.plans import views
from taskgrid.vocab import SUBMISSION_SCHEMA, TASK_COLUMNS


@pytest.fixture(scope="module")
def tasks(spark):
    return edge_tasks(spark)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()) if columns else map(tuple, df.collect()))


def test_lookup_finds_each_named_task_once(spark, tasks):
    named = spark.createDataFrame([(3,), (3,), (99,), (None,), (7,)], "id long")
    assert rows(lookup_tasks(tasks, named), "id", "title") == [(3, "VAT 5.0"), (7, "No status")]


def test_dashboard_panels(tasks):
    assert rows(views.top_overdue(tasks, AS_OF, 3)) == [
        (1, 1, "Pay invoice", 5, "Ana", "Accounts"), (2, 11, "Tie", 5, "Invoice desk", "Accounts"), (3, 12, "Blank department", 15, "Ben", "—")]
    assert rows(views.top_due_today(tasks, AS_OF)) == [
        (1, 2, "Renew license (annual)", "High", "Not Started", "Ben"), (2, 5, "Close books", "High", "Completed", "Ben")]


def test_view_counts(tasks):
    assert metrics.view_counts(tasks, AS_OF).first().asDict() == {
        "follow_up_today": 3, "overdue_list": 4, "approvals": 1, "completed_report": 1, "pending_report": 3, "active_tab": 11, "completed_tab": 1}


def test_report_preview_hides_only_the_id(tasks):
    preview = views.report_preview(views.pending_report(tasks))
    assert preview.columns == [*TASK_COLUMNS[1:], "position"]
    assert rows(preview, "position", "title", "assigned_to", "priority", "due_date") == [
        (1, "VAT 5.0", "ana", "Medium", dt.date(2024, 1, 22)), (2, "VAT 500", " Ana ", "Low", dt.date(2024, 1, 23)), (3, "Approve budget", "All", None, None)]


def test_task_board_shows_cards_by_tab(tasks):
    board = views.task_board(tasks, WorklistFilter(search="invoice"), AS_OF)
    assert rows(board) == [
        (1, 1, "Pay invoice", "Ana", "Accounts", "2024-01-10", "Urgent", "In Progress", True, "Overdue", "active"),
        (2, 11, "Tie", "Invoice desk", "Accounts", "2024-01-10", "Urgent", "In Progress", True, "Overdue", "active"),
        (3, 5, "Close books", "Ben", "Accounts", "2024-01-15", "High", "Completed", False, "High", "completed")]
    assert rows(views.board_tab_counts(board)) == [("active", 2), ("completed", 1)]


def sent(spark, *given):
    return spark.createDataFrame([tuple({"submission_id": i + 1, **g}.get(f.name) for f in SUBMISSION_SCHEMA) for i, g in enumerate(given)], SUBMISSION_SCHEMA)


def test_the_first_failing_check_rejects_a_submission(spark):
    good = {"title": "Call", "assigned_to": "Ana"}
    subs = sent(spark, good, {**good, "title": " \t"}, {**good, "title": None, "assigned_to": ""}, {**good, "assigned_to": " "}, {**good, "department": "accounts", "status": "Done"},
                {**good, "priority": "urgent"}, {**good, "status": ""}, {**good, "department": "HR", "priority": "Low", "status": "Pending"})
    assert rows(submissions.validate_submissions(subs)) == [
        (1, None), (2, "blank_title"), (3, "blank_title"), (4, "blank_assignee"), (5, "bad_department"), (6, "bad_priority"), (7, "bad_status"), (8, None)]


def test_unset_fields_take_the_defaults_of_the_form(spark):
    day = dt.date(2024, 1, 2)
    subs = sent(spark, {"title": " Call\n", "assigned_to": "Ana　B "}, {"title": "x", "description": " d ", "department": "VAT/Tax", "priority": "", "start_date": day, "due_date": day, "follow_up_date": day, "status": "Pending", "remarks": "r"})
    assert rows(submissions.normalize_submissions(subs, AS_OF)) == [
        (1, "Call", "", "Accounts", "Ana　B", "Medium", AS_OF, AS_OF, None, "Not Started", ""),
        (2, "x", "d", "VAT/Tax", "", "", day, day, day, "Pending", "r")]
