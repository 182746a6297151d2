"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads ``<tables_dir>/<table>.parquet`` with the declared schema, runs
one operator composition and returns the result DataFrame (lazily, except
jobs whose purpose is to write). Parameters default to the reporting day the
tables describe; pass your own for other days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.operators import cards, changes, learn, metrics, people, repair, submissions, versions
from taskgrid.operators.filters import WorklistFilter, due_on, due_within, equals_filter, follow_up_on, overdue, search
from taskgrid.operators.filters import lookup_tasks as _lookup
from taskgrid.operators.ordering import order_worklist as _order_worklist
from taskgrid.operators.ordering import top_k
from taskgrid.plans import history, pages, refresh, views, worklists
from taskgrid.session import work_dir
from taskgrid.sources import records, snapshots
from taskgrid.sources.export import export_report
from taskgrid.sources.snapshots import max_value
from taskgrid.sources.tables import check_task_constraints, read_table

# The reporting day and clock the tables describe.
DEFAULT_AS_OF = dt.date(2025, 3, 17)
DEFAULT_NOW = dt.datetime(2025, 3, 17, 12, 0, 0, tzinfo=dt.timezone.utc)

# The Task List spec used when none is given: invoices due this week.
DEFAULT_SPEC = WorklistFilter(search="invoice", due_this_week=True)


def _tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tasks")


# --- per-task columns -------------------------------------------------------

def status_classes(spark, tables_dir):
    """Each task under the four meanings of active."""
    return cards.status_classes(_tasks(spark, tables_dir))


def overdue_flag(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Dashboard overdue flag per task (null status counts as open)."""
    return cards.overdue_flags(_tasks(spark, tables_dir), as_of)


def days_late(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Calendar days from due date to as_of for every task with a due date."""
    return cards.days_late_of(_tasks(spark, tables_dir), as_of)


def priority_rank(spark, tables_dir):
    """Worklist sort rank of each task's priority."""
    return cards.priority_ranks(_tasks(spark, tables_dir))


def attention_level(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Card highlight class per task."""
    return cards.attention_levels(_tasks(spark, tables_dir), as_of)


def task_cards(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Every task as a card, numbered in worklist order."""
    return views.task_cards(_tasks(spark, tables_dir), as_of)


def clean_text(spark, tables_dir):
    """Stripped text fields and blank markers per task."""
    return cards.clean_text(_tasks(spark, tables_dir))


def split_by_completion(spark, tables_dir):
    """Active / Completed tab of every task."""
    return cards.split_by_completion(_tasks(spark, tables_dir))


def order_worklist(spark, tables_dir):
    """Position of every task in worklist order."""
    return _order_worklist(_tasks(spark, tables_dir)).select("id", "position")


def top_tasks(spark, tables_dir, k=5):
    """First k tasks of the whole table in worklist order."""
    return top_k(_tasks(spark, tables_dir), k).select("position", "id")


# --- scans and filters ------------------------------------------------------

def read_tasks(spark, tables_dir):
    """The task table with its declared schema, after checking key and title."""
    tasks = _tasks(spark, tables_dir)
    check_task_constraints(tasks)
    return tasks


def filter_status(spark, tables_dir, v="Pending"):
    """Tasks whose status equals v exactly (off for None, '' or 'All')."""
    return _filtered(spark, tables_dir, equals_filter("status", v))


def filter_priority(spark, tables_dir, v="Urgent"):
    """Tasks whose priority equals v exactly (off for None, '' or 'All')."""
    return _filtered(spark, tables_dir, equals_filter("priority", v))


def filter_department(spark, tables_dir, v="VAT / Tax"):
    """Tasks whose department equals v exactly (off for None, '' or 'All')."""
    return _filtered(spark, tables_dir, equals_filter("department", v))


def filter_assignee(spark, tables_dir, v="Front Office"):
    """Tasks whose assignee equals v exactly (off for None, '' or 'All'); no trimming or case folding."""
    return _filtered(spark, tables_dir, equals_filter("assigned_to", v))


def filter_due_on(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Tasks due on as_of, whatever their status."""
    return _filtered(spark, tables_dir, due_on(as_of))


def follow_up_today(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Tasks whose follow-up date is as_of, whatever their status."""
    return _filtered(spark, tables_dir, follow_up_on(as_of))


def overdue_tasks(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Open tasks (status not null, not Completed/Cancelled) due before as_of."""
    return _filtered(spark, tables_dir, overdue(as_of))


def due_this_week(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Open tasks (list rule) due from as_of through as_of + 7."""
    return _filtered(spark, tables_dir, due_within(as_of, 7))


def search_tasks(spark, tables_dir, term="invoice"):
    """Tasks whose title, description or assignee matches the term as a regex."""
    return _filtered(spark, tables_dir, search(term, regex=True))


def search_tasks_literal(spark, tables_dir, term="5.0"):
    """Tasks whose title, description or assignee contains the term as plain text."""
    return _filtered(spark, tables_dir, search(term, regex=False))


def _filtered(spark, tables_dir, cond):
    tasks = _tasks(spark, tables_dir)
    return tasks if cond is None else tasks.where(cond)


def lookup_tasks(spark, tables_dir):
    """Current rows of every task named in the change log."""
    changes = read_table(spark, tables_dir, "task_changes")
    return _lookup(_tasks(spark, tables_dir), changes)


# --- counters ---------------------------------------------------------------

def dashboard_counters(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """The eight dashboard counters for as_of, in one row."""
    return metrics.dashboard_counters(_tasks(spark, tables_dir), as_of)


def dashboard_by_department(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """The eight dashboard counters per stored department value."""
    return metrics.dashboard_by_department(_tasks(spark, tables_dir), as_of)


def active_by_department(spark, tables_dir):
    """Listed-open tasks per non-null department, largest first, numbered."""
    return metrics.active_by_department(_tasks(spark, tables_dir))


def assignee_list(spark, tables_dir):
    """Distinct non-blank assignees as stored, numbered in code-point order."""
    return metrics.assignee_list(_tasks(spark, tables_dir))


def unify_assignees(spark, tables_dir):
    """One spelling per assignee for every task: the one most of the person's tasks carry."""
    return people.unify_assignees(_tasks(spark, tables_dir))


def assignee_workload(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Open, overdue, due-this-week and completed counts per non-blank assignee."""
    return metrics.assignee_workload(_tasks(spark, tables_dir), as_of)


def due_date_calendar(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Dashboard-active tasks due on each of the eight days from as_of."""
    return metrics.due_date_calendar(_tasks(spark, tables_dir), as_of)


def view_counts(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Row counts of every list the app shows for as_of, in one row."""
    return metrics.view_counts(_tasks(spark, tables_dir), as_of)


def approx_assignee_count(spark, tables_dir):
    """Estimated distinct non-blank assignees per department (HyperLogLog++)."""
    return metrics.approx_assignee_count(_tasks(spark, tables_dir))


def approx_days_late_quantiles(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Overdue count and approximate median / 90th percentile days late per department."""
    return metrics.approx_days_late_quantiles(_tasks(spark, tables_dir), as_of)


def data_quality_profile(spark, tables_dir):
    """Nulls, blank text and off-vocabulary values per task column, from one scan."""
    return metrics.data_quality_profile(_tasks(spark, tables_dir))


def report_column_widths(spark, tables_dir):
    """Export column widths of the unfiltered task report."""
    return metrics.column_widths(_tasks(spark, tables_dir))


# --- lists and reports ------------------------------------------------------

def top_overdue(spark, tables_dir, as_of=DEFAULT_AS_OF, k=5):
    """First k overdue tasks (list rule) in worklist order, with days late."""
    return views.top_overdue(_tasks(spark, tables_dir), as_of, k)


def top_due_today(spark, tables_dir, as_of=DEFAULT_AS_OF, k=5):
    """First k tasks due on as_of, any status, in worklist order."""
    return views.top_due_today(_tasks(spark, tables_dir), as_of, k)


def follow_up_queue(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Cards of tasks whose follow-up date is as_of, in worklist order."""
    return views.follow_up_queue(_tasks(spark, tables_dir), as_of)


def overdue_queue(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Every overdue task (list rule) with days late, in worklist order."""
    return views.overdue_queue(_tasks(spark, tables_dir), as_of)


def approval_queue(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Cards of listed-open Management Approval tasks, in worklist order."""
    return views.approval_queue(_tasks(spark, tables_dir), as_of)


def _exported(spark, report, name, as_of, out_dir):
    """Write a report as its headed file set (13 columns in worklist order); return the numbered rows."""
    out_dir = out_dir or work_dir(spark, name)
    export_report(report, out_dir, name, as_of, order_by=None)
    return report


def filtered_report(spark, tables_dir, status="All", priority="All", department="All", as_of=DEFAULT_AS_OF,
                    out_dir=None):
    """Tasks filtered by status, priority and department; written as office_tasks_<day>."""
    report = views.filtered_report(_tasks(spark, tables_dir), status, priority, department)
    return _exported(spark, report, "office_tasks", as_of, out_dir)


def completed_report(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir=None):
    """Completed tasks in worklist order; written as completed_tasks_<day>."""
    return _exported(spark, views.completed_report(_tasks(spark, tables_dir)), "completed_tasks", as_of, out_dir)


def pending_report(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir=None):
    """Pending tasks in worklist order; written as pending_tasks_<day>."""
    return _exported(spark, views.pending_report(_tasks(spark, tables_dir)), "pending_tasks", as_of, out_dir)


def report_preview(spark, tables_dir):
    """Preview of the pending report: every column but id."""
    return views.report_preview(views.pending_report(_tasks(spark, tables_dir)))


def worklist(spark, tables_dir, spec: WorklistFilter = DEFAULT_SPEC, as_of=DEFAULT_AS_OF):
    """The Task List result of one filter spec, numbered in worklist order."""
    return views.worklist(_tasks(spark, tables_dir), spec, as_of)


def task_board(spark, tables_dir, spec: WorklistFilter = DEFAULT_SPEC, as_of=DEFAULT_AS_OF, out_dir=None):
    """The Task List page as cards; the row count of each tab is written beside it."""
    board = views.task_board(_tasks(spark, tables_dir), spec, as_of)
    out_dir = out_dir or work_dir(spark, "task_board")
    views.board_tab_counts(board).write.mode("overwrite").parquet(f"{out_dir}/tab_counts")
    return board


# --- submissions ------------------------------------------------------------

def next_task_id(tasks: DataFrame, next_id: int | None) -> int:
    """The given next id, or one more than the largest task id."""
    if next_id is not None:
        return int(next_id)
    top = max_value(tasks, "id")
    return 1 if top is None else int(top) + 1


def validate_submissions(spark, tables_dir, out_dir=None):
    """Reject reason of every raw submission; rejected ones are also written to a quarantine."""
    subs = read_table(spark, tables_dir, "task_submissions")
    out_dir = out_dir or work_dir(spark, "validate_submissions")
    submissions.rejected(subs).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return submissions.validate_submissions(subs)


def normalize_submissions(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Submissions with text stripped and the form's defaults filled."""
    return submissions.normalize_submissions(read_table(spark, tables_dir, "task_submissions"), as_of)


def double_submits(spark, tables_dir, window=10):
    """Submissions that were sent again within ``window`` seconds, each with the first one of its chain."""
    return submissions.double_submits(read_table(spark, tables_dir, "task_submissions"), window)


def insert_tasks(spark, tables_dir, next_id=None, out_dir=None):
    """Fresh task ids for accepted submissions, in submission order.

    The assignments are written with a commit record holding the next unused id.
    """
    tasks = _tasks(spark, tables_dir)
    subs = read_table(spark, tables_dir, "task_submissions")
    first = next_task_id(tasks, next_id)
    out_dir = out_dir or work_dir(spark, "insert_tasks")
    submissions.assign_ids(subs, first).write.mode("overwrite").parquet(f"{out_dir}/ids")
    ids = spark.read.parquet(f"{out_dir}/ids")
    top = max_value(ids, "id")
    nxt = first if top is None else int(top) + 1
    spark.createDataFrame([(None, nxt, None, "insert_tasks", None)], snapshots.META_SCHEMA).coalesce(1).write.mode(
        "overwrite").json(f"{out_dir}/meta")
    return ids


def add_tasks(spark, tables_dir, as_of=DEFAULT_AS_OF, next_id=None, now=DEFAULT_NOW, out_dir=None):
    """Validate, normalise and append submissions; writes the next snapshot and its quarantine.

    The snapshot's commit record stores the next unused id.
    """
    tasks = _tasks(spark, tables_dir)
    subs = read_table(spark, tables_dir, "task_submissions")
    first = next_task_id(tasks, next_id)
    out_dir = out_dir or work_dir(spark, "add_tasks")
    submissions.rejected(subs).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    new_rows = submissions.new_task_rows(subs, as_of, first, now)
    nxt = max(first, (max_value(new_rows, "id") or first - 1) + 1)
    return snapshots.write_snapshot(tasks.unionByName(new_rows), snapshots.next_version_path(spark, out_dir), next_id=nxt)


# --- edits and the click log ------------------------------------------------

def repair_tasks(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Every task repaired as the edit form does, with a repaired flag."""
    return repair.repair_tasks(_tasks(spark, tables_dir), as_of)


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, "task_changes")


def update_tasks(spark, tables_dir):
    """Latest edit-form update of each task applied to the table."""
    return changes.update_tasks(_tasks(spark, tables_dir), changes.ops(_changes(spark, tables_dir), "update"))


def complete_tasks(spark, tables_dir):
    """The table after every complete click of the log (latest click stamps updated_at)."""
    return changes.complete_tasks(_tasks(spark, tables_dir), changes.ops(_changes(spark, tables_dir), "complete"))


def delete_tasks(spark, tables_dir):
    """The table without the tasks named by a delete click."""
    return changes.delete_tasks(_tasks(spark, tables_dir), changes.ops(_changes(spark, tables_dir), "delete"))


def apply_task_changes(spark, tables_dir, out_dir=None):
    """Replay the click log; the result is written as the next snapshot with its highest seq."""
    tasks, log = _tasks(spark, tables_dir), _changes(spark, tables_dir)
    out_dir = out_dir or work_dir(spark, "apply_task_changes")
    result = changes.apply_changes(tasks, log)
    return snapshots.write_snapshot(result, snapshots.next_version_path(spark, out_dir), max_seq=max_value(log, "seq"))


def change_log_audit(spark, tables_dir, out_dir=None):
    """Per distinct change: copies and effect; ineffective ones go to a review folder."""
    audit = changes.change_audit(_tasks(spark, tables_dir), _changes(spark, tables_dir))
    out_dir = out_dir or work_dir(spark, "change_log_audit")
    audit.write.mode("overwrite").parquet(f"{out_dir}/audit")
    stored = spark.read.parquet(f"{out_dir}/audit")
    stored.where(~F.col("effective")).write.mode("overwrite").parquet(f"{out_dir}/review")
    return stored


def refresh_from_new_changes(spark, tables_dir, since=dt.datetime(2025, 3, 16, tzinfo=dt.timezone.utc), store_dir=None):
    """Bring the stored task table up to date from only the clicks received since; every task this changes.

    Without a stored table in ``store_dir``, the one of all clicks received
    before ``since`` is written first. A further run with the same folder takes
    up only what has arrived in between.
    """
    store_dir = store_dir or work_dir(spark, "task_table")
    tasks, log = _tasks(spark, tables_dir), _changes(spark, tables_dir)
    if snapshots.latest_version(spark, store_dir) is None:
        refresh.first_table(tasks, log, snapshots.version_path(store_dir, 1), before=since)
    return refresh.refresh(spark, store_dir, tasks, log)


def task_history(spark, tables_dir):
    """Every version of every task, with the clicks and times that started and ended it."""
    return versions.task_versions(_tasks(spark, tables_dir), _changes(spark, tables_dir))


def snapshot_at_time(spark, tables_dir, t=dt.datetime(2025, 3, 8, tzinfo=dt.timezone.utc)):
    """The table as it stood at time t."""
    return changes.snapshot_at(_tasks(spark, tables_dir), _changes(spark, tables_dir), t)


def dashboard_history(spark, tables_dir, first_day=dt.date(2025, 3, 1), last_day=dt.date(2025, 3, 16)):
    """Dashboard counters at the end of each day from first_day to last_day."""
    return history.dashboard_history(_tasks(spark, tables_dir), _changes(spark, tables_dir), first_day, last_day)


def backlog_flow(spark, tables_dir, first_day=dt.date(2025, 3, 1), last_day=dt.date(2025, 3, 16)):
    """Open tasks at the start and end of each day per department, with those that entered and departed."""
    return history.backlog_flow(_tasks(spark, tables_dir), _changes(spark, tables_dir), first_day, last_day)


# --- the JSON export ----------------------------------------------------------

def ingest_task_records(spark, tables_dir, out_dir=None):
    """Type the raw export, quarantine invalid rows, keep one version per id; written as a table."""
    raw = read_table(spark, tables_dir, "task_records")
    out_dir = out_dir or work_dir(spark, "ingest_task_records")
    records.record_rejects(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return snapshots.write_snapshot(records.ingest_records(raw), f"{out_dir}/snapshot")


def task_record_rejects(spark, tables_dir):
    """The export rows that cannot be typed, counted per (id, reason)."""
    return records.record_rejects(read_table(spark, tables_dir, "task_records"))


def snapshot_diff(spark, tables_dir):
    """Ids added, removed or changed in the typed export relative to the task table."""
    typed = records.ingest_records(read_table(spark, tables_dir, "task_records"))
    return repair.snapshot_diff(_tasks(spark, tables_dir), typed)


def upsert_task_records(spark, tables_dir, out_dir=None):
    """Merge the typed export into the task table; written as a new snapshot version."""
    typed = records.ingest_records(read_table(spark, tables_dir, "task_records"))
    merged = repair.upsert(_tasks(spark, tables_dir), typed)
    out_dir = out_dir or work_dir(spark, "upsert_task_records")
    return snapshots.write_snapshot(merged, snapshots.next_version_path(spark, out_dir), extra=("source",))


def write_task_snapshot(spark, tables_dir, target=None):
    """Write the task table as a snapshot unless the target already holds one; read it back."""
    target = target or work_dir(spark, "write_task_snapshot")
    return snapshots.write_task_snapshot(_tasks(spark, tables_dir), target)


# --- saved worklist requests --------------------------------------------------

def batch_worklists(spark, tables_dir, out_dir=None):
    """Every saved request's matches in worklist order; invalid requests are reported to a folder."""
    tasks = _tasks(spark, tables_dir)
    reqs = read_table(spark, tables_dir, "worklist_requests")
    out_dir = out_dir or work_dir(spark, "batch_worklists")
    worklists.invalid_requests(reqs).write.mode("overwrite").parquet(f"{out_dir}/invalid_requests")
    return worklists.batch_worklists(tasks, reqs)


def worklist_request_counts(spark, tables_dir):
    """Active / Completed tab counts for every saved request."""
    requests = read_table(spark, tables_dir, "worklist_requests")
    return worklists.worklist_request_counts(_tasks(spark, tables_dir), requests)


# --- pages ----------------------------------------------------------------------

def dashboard_page(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir=None):
    """The Dashboard page: all four panels published from one snapshot; returns the counters."""
    page = pages.dashboard_page(_tasks(spark, tables_dir), as_of)
    paths = page.publish(out_dir or work_dir(spark, "dashboard_page"))
    return spark.read.parquet(paths["dashboard_counters"])


def follow_up_page(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir=None):
    """The Follow-up page: its three lists are published; returns each tab's count."""
    tasks = _tasks(spark, tables_dir)
    pages.follow_up_page(tasks, as_of).publish(out_dir or work_dir(spark, "follow_up_page"))
    return pages.follow_up_tab_counts(tasks, as_of)


def reports_export(spark, tables_dir, as_of=DEFAULT_AS_OF, status="All", priority="All", department="All",
                   out_dir=None):
    """The Reports page: three headed CSV file sets named by report and day."""
    out_dir = out_dir or work_dir(spark, "reports_export")
    return pages.export_reports(_tasks(spark, tables_dir), out_dir, as_of, status, priority, department)


def nightly_refresh(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir=None):
    """Replay the log, write the next snapshot, publish every view; (name, rows) per output."""
    out_dir = out_dir or work_dir(spark, "nightly_refresh")
    return pages.nightly_refresh(spark, _tasks(spark, tables_dir), _changes(spark, tables_dir), out_dir, as_of)


# --- learned helpers ----------------------------------------------------------------

def suggest_department(spark, tables_dir):
    """A department for every task whose department is missing or off-list."""
    return learn.suggest_department(_tasks(spark, tables_dir))


def predict_overdue_risk(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Risk of going overdue for every open task not yet due."""
    return learn.predict_overdue_risk(_tasks(spark, tables_dir), _changes(spark, tables_dir), as_of)


# --- further reports ------------------------------------------------------------------

def stale_tasks(spark, tables_dir, as_of=DEFAULT_AS_OF, days=14):
    """Open tasks of the table after the click log that were untouched for more than `days` days, in worklist order."""
    current = changes.apply_changes(_tasks(spark, tables_dir), _changes(spark, tables_dir))
    return views.stale_tasks(current, as_of, days)


def follow_up_backlog(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Missed follow-ups on open tasks, per department."""
    return views.follow_up_backlog(_tasks(spark, tables_dir), as_of)


def department_cycle_time(spark, tables_dir):
    """Per department: completed task lives and the days from creation to completion."""
    return history.department_cycle_time(_tasks(spark, tables_dir), _changes(spark, tables_dir))


def assignee_history(spark, tables_dir):
    """Per day of the click log and assignee: open, completed and overdue tasks at day end."""
    return history.assignee_history(_tasks(spark, tables_dir), _changes(spark, tables_dir))


def priority_escalations(spark, tables_dir):
    """Edits in the click log that raised a task's priority, with their day."""
    return history.priority_escalations(_tasks(spark, tables_dir), _changes(spark, tables_dir))
