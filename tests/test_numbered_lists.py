"""Several lists numbered from one sort equal the same lists numbered alone."""

import glob
import tempfile

from pyspark.sql import functions as F

from taskgrid.jobs import DEFAULT_AS_OF, completed_report
from taskgrid.operators.ordering import with_positions, worklist_order
from taskgrid.plans import pages
from taskgrid.sources import export
from taskgrid.sources.tables import read_table
from taskgrid.vocab import TASK_SCHEMA


def test_lists_share_one_sort(spark, sf001):
    tasks = read_table(spark, sf001, "tasks").select("id", "priority", "due_date", "status", "department")
    members = {"all": F.lit(True), "none": F.lit(False), "open": F.col("status") == "Pending", "hr": F.col("department") == "HR", "unknown": F.lit(None).cast("boolean")}
    rank = {"Urgent": 1, "High": 2, "Medium": 3, "Low": 4}
    rows = sorted(tasks.collect(), key=lambda r: (rank.get(r.priority, 5), r.due_date is None, r.due_date and r.due_date.toordinal(), r.id))
    want = {"all": rows, "none": [], "unknown": [], "open": [r for r in rows if r.status == "Pending"], "hr": [r for r in rows if r.department == "HR"]}
    for name, got in with_positions(tasks, worklist_order(), members, num_partitions=7).items():
        assert got.columns == [*tasks.columns, "position"]
        assert sorted((r.position, r.id) for r in got.collect()) == [(i + 1, r.id) for i, r in enumerate(want[name])]


def test_report_files_keep_the_order_of_the_list(spark, sf001):
    out = tempfile.mkdtemp()
    pages.export_reports(read_table(spark, sf001, "tasks"), out, DEFAULT_AS_OF)
    report = completed_report(spark, sf001, out_dir=out + "/alone")
    want = [r.id for r in sorted(report.select("id", "position").collect(), key=lambda r: r.position)]
    for folder in (out, out + "/alone"):
        files = sorted(glob.glob(f"{folder}/completed_tasks_{DEFAULT_AS_OF}/part-*.csv"))
        rows = [r.id for f in files for r in export.read_report(spark, f, TASK_SCHEMA).collect()]
        assert len(files) > 1 and rows == want
