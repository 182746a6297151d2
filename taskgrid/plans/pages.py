"""Page-level jobs: every panel of a page from one snapshot and one day.

Each page returns its panels as DataFrames; ``publish`` writes each panel to
its own folder. The input is one immutable snapshot, so all panels agree on
the data even though each is planned (and pruned) separately.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.functions.status import open_listed
from taskgrid.operators import metrics
from taskgrid.operators.cards import card_columns
from taskgrid.operators.filters import equals_filter, follow_up_on, overdue
from taskgrid.plans import refresh, views
from taskgrid.sources import snapshots
from taskgrid.sources.export import export_report, read_report, report_stem
from taskgrid.vocab import APPROVAL_DEPARTMENT, TASK_COLUMNS, TASK_SCHEMA


@dataclasses.dataclass
class Page:
    """Named panels of one page."""

    panels: dict[str, DataFrame]

    def publish(self, out_dir: str) -> dict[str, str]:
        """Write every panel to ``<out_dir>/<name>``; returns the paths."""
        paths = {}
        for name, df in self.panels.items():
            path = f"{out_dir.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(path)
            paths[name] = path
        return paths


def dashboard_page(tasks: DataFrame, as_of: dt.date, k: int = 5) -> Page:
    """Counters, top overdue, top due today and active tasks by department."""
    return Page(
        {
            "dashboard_counters": metrics.dashboard_counters(tasks, as_of),
            "top_overdue": views.top_overdue(tasks, as_of, k),
            "top_due_today": views.top_due_today(tasks, as_of, k),
            "active_by_department": metrics.active_by_department(tasks),
        }
    )


def follow_up_page(tasks: DataFrame, as_of: dt.date) -> Page:
    """Today's follow-ups, every overdue task and open approvals, numbered in one pass."""
    lists = views.numbered_lists(
        tasks.select(*views.CARD_INPUT, "follow_up_date"),
        {
            "follow_up_today": follow_up_on(as_of),
            "overdue": overdue(as_of),
            "approvals": (F.col("department") == APPROVAL_DEPARTMENT) & open_listed(),
        },
    )
    return Page(
        {
            "follow_up_today": lists["follow_up_today"].select("position", *card_columns(as_of)),
            "overdue": lists["overdue"].select(*views.overdue_queue_columns(as_of)),
            "approvals": lists["approvals"].select("position", *card_columns(as_of)),
        }
    )


def follow_up_tab_counts(tasks: DataFrame, as_of: dt.date) -> DataFrame:
    """(tab, tasks): row count of each Follow-up tab, in one aggregation."""
    counts = metrics.view_counts(tasks, as_of)
    return counts.selectExpr(
        "stack(3, 'follow_up_today', follow_up_today, 'overdue', overdue_list, 'approvals', approvals) "
        "AS (tab, tasks)"
    )


REPORTS = ("office_tasks", "completed_tasks", "pending_tasks")


def report_frames(tasks: DataFrame, status=None, priority=None, department=None) -> dict[str, DataFrame]:
    """The three reports of the Reports page (13 columns plus position), numbered in one pass."""
    office = F.lit(True)
    for column, value in (("status", status), ("priority", priority), ("department", department)):
        cond = equals_filter(column, value)
        if cond is not None:
            office = office & cond
    lists = views.numbered_lists(
        tasks,
        {
            "office_tasks": office,
            "completed_tasks": F.col("status") == "Completed",
            "pending_tasks": F.col("status") == "Pending",
        },
    )
    return {name: df.select(*TASK_COLUMNS, "position") for name, df in lists.items()}


def export_reports(tasks: DataFrame, out_dir: str, as_of: dt.date, status=None, priority=None,
                   department=None) -> DataFrame:
    """Write the three reports as headed CSV file sets named ``<report>_<day>``.

    Each report's column widths are written beside it. Returns (report,
    file_stem, rows), with rows counted from the files read back.
    """
    spark = tasks.sparkSession
    rows = []
    for name, df in report_frames(tasks, status, priority, department).items():
        path = export_report(df, out_dir, name, as_of, order_by=None)
        back = read_report(spark, path, TASK_SCHEMA)
        metrics.column_widths(back).write.mode("overwrite").parquet(f"{path}_widths")
        rows.append((name, report_stem(name, as_of), back.count()))
    return spark.createDataFrame(rows, "report string, file_stem string, rows long")


def nightly_refresh(spark: SparkSession, tasks: DataFrame, changes: DataFrame, out_dir: str, as_of: dt.date) -> DataFrame:
    """Replay the day's changes, write the next snapshot, then publish every view for as_of.

    The snapshot for as_of is written once, from that of the last day before it
    and the clicks received since; a rerun finds it committed and publishes
    from it again, so no change is applied twice. Returns (name, rows) per
    published output.
    """
    root = f"{out_dir.rstrip('/')}/snapshot"
    snap_path = f"{root}/{as_of.isoformat()}"
    if not snapshots.is_committed(spark, snap_path):
        earlier = snapshots.latest_folder(spark, root, below=as_of.isoformat())
        if earlier is None:
            refresh.first_table(tasks, changes, snap_path)
        else:
            refresh.next_table(spark, f"{root}/{earlier}", snap_path, tasks, changes)
    snap = snapshots.read_snapshot(spark, snap_path)
    views_dir = f"{out_dir.rstrip('/')}/views/{as_of.isoformat()}"
    outputs = {}
    outputs.update(dashboard_page(snap, as_of).panels)
    lists = views.numbered_lists(
        snap,
        {
            "follow_up_queue": follow_up_on(as_of),
            "overdue_queue": overdue(as_of),
            "approval_queue": (F.col("department") == APPROVAL_DEPARTMENT) & open_listed(),
            "office_tasks": F.lit(True),
            "completed_tasks": F.col("status") == "Completed",
            "pending_tasks": F.col("status") == "Pending",
        },
    )
    outputs["follow_up_queue"] = lists["follow_up_queue"].select("position", *card_columns(as_of))
    outputs["overdue_queue"] = lists["overdue_queue"].select(*views.overdue_queue_columns(as_of))
    outputs["approval_queue"] = lists["approval_queue"].select("position", *card_columns(as_of))
    for name in ("office_tasks", "completed_tasks", "pending_tasks"):
        outputs[name] = lists[name].select(*TASK_COLUMNS, "position")
    Page(outputs).publish(views_dir)
    counted = [("snapshot", snapshots.read_meta(spark, snap_path)["rows"])]
    for name in outputs:
        counted.append((name, spark.read.parquet(f"{views_dir}/{name}").count()))
    return spark.createDataFrame(counted, "name string, rows long")


__all__ = ["Page", "dashboard_page", "export_reports", "follow_up_page", "follow_up_tab_counts", "nightly_refresh"]
