"""Small made-up rows with known answers: export typing, saved requests, cycle time, stale tasks, days, versions and CSV text."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T
from test_batch_worklists import _expected

from taskgrid import jobs
from taskgrid.operators import learn
from taskgrid.operators.changes import apply_changes
from taskgrid.plans import views
from taskgrid.plans.history import completion_cycles, dashboard_history
from taskgrid.plans.worklists import batch_worklists, worklist_request_counts
from taskgrid.sources import export, records, snapshots
from taskgrid.sources.tables import read_table
from taskgrid.vocab import CHANGE_SCHEMA, RECORD_SCHEMA, REQUEST_SCHEMA, TASK_SCHEMA


def rows(spark, schema, *given):
    return spark.createDataFrame([tuple(g.get(f.name) for f in schema) for g in given], schema)


def at(day, hour=9):
    return dt.datetime(2025, 3, day, hour)


def test_export_rows_are_typed_strictly(spark):
    good = {"title": "a", "due_date": "2025-03-01", "created_at": "2025-03-01T10:00:00.1234567891+04:00"}
    raw = rows(spark, RECORD_SCHEMA, {"id": 1, **good}, {"id": 2, **good, "due_date": "2025-03-01\n"}, {"id": 3, **good, "due_date": " 2025-03-01"},
               {"id": 4, **good, "created_at": "2025-03-01T10:00:00+04:00\n"}, {"id": 5, **good, "created_at": "2025-03-01T10:00:00.+04:00"})
    assert {r.id: r.reason for r in records.classify_records(raw).collect()} == {1: None, 2: "bad_date", 3: "bad_date", 4: "bad_timestamp", 5: "bad_timestamp"}
    assert records.typed_records(raw).select(F.unix_micros("created_at")).first()[0] == 1740808800123456


def test_text_that_looks_like_the_null_marker_survives_export(spark):
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("title", T.StringType())])
    given = [(1, "\\N"), (2, "\\\\N"), (3, None), (4, ""), (5, " a "), (6, "N"), (7, "x\\N"), (8, 'q"\n,')]
    path = export.export_report(spark.createDataFrame(given, schema), tempfile.mkdtemp(), "r", dt.date(2025, 3, 17), columns=["position", "title"])
    assert sorted(map(tuple, export.read_report(spark, path, schema).collect())) == given


def test_six_hundred_patterns_match_one_request_at_a_time(spark, sf0001):
    tasks = read_table(spark, sf0001, "tasks")
    request = {"as_of": dt.date(2025, 3, 17), "due_today": False, "overdue": False, "due_this_week": False}
    asked = [{**request, "request_id": i, "search": f"{'abcdefghij'[i % 10]}.{{{i % 7}}}{'rstlne'[i % 6]}|x{i}", "status": ["All", "Pending", None][i % 3]} for i in range(600)]
    asked += [{**request, "request_id": 600, "search": "("}, {**request, "request_id": 601, "priority": "High", "overdue": True}]
    table = rows(spark, REQUEST_SCHEMA, *asked)
    filled = [{f.name: a.get(f.name) for f in REQUEST_SCHEMA} for a in asked]
    pairs, counts = _expected([r.asDict() for r in tasks.collect()], filled)
    assert sorted(map(tuple, batch_worklists(tasks, table).collect())) == sorted(pairs)
    assert {r[0]: tuple(r)[1:] for r in worklist_request_counts(tasks, table).collect()} == counts


def test_a_pattern_only_the_search_engine_rejects_is_reported(spark, sf0001):
    asked = [{"request_id": i, "as_of": dt.date(2025, 3, 17), "search": s, "due_today": False, "overdue": False, "due_this_week": False} for i, s in enumerate(("a{", "a", None))]
    got = {r.request_id: r for r in worklist_request_counts(read_table(spark, sf0001, "tasks"), rows(spark, REQUEST_SCHEMA, *asked)).collect()}
    assert [got[i].valid for i in range(3)] == [False, True, True] and got[0].active_tasks is None and got[2].active_tasks > got[1].active_tasks > 0


def test_an_ignored_insert_starts_no_task_life(spark):
    tasks = rows(spark, TASK_SCHEMA)
    log = rows(spark, CHANGE_SCHEMA, *[{"seq": s, "changed_at": at(d), "op": op, "id": 5, "department": dep} for s, d, op, dep in
                                       [(1, 1, "insert", "HR"), (2, 3, "complete", None), (3, 6, "insert", "Sales"), (4, 7, "complete", None)]])
    got = completion_cycles(tasks, log, block=2).collect()
    assert [(r.id, r.department, r.days) for r in got] == [(5, "HR", 2.0)]


def test_tasks_edited_in_the_log_are_not_stale(spark):
    old = {"title": "t", "status": "Pending", "updated_at": dt.datetime(2025, 2, 1)}
    tasks = rows(spark, TASK_SCHEMA, {"id": 1, **old}, {"id": 2, **old})
    log = rows(spark, CHANGE_SCHEMA, {"seq": 1, "changed_at": at(10), "op": "update", "id": 2, "title": "u", "status": "Pending"})
    got = views.stale_tasks(apply_changes(tasks, log), dt.date(2025, 3, 17)).collect()
    assert [(r.position, r.id, r.idle_days) for r in got] == [(1, 1, 44)]


def test_history_has_every_day_of_a_short_or_empty_log(spark):
    tasks = rows(spark, TASK_SCHEMA, {"id": 1, "title": "t", "status": "Pending"})
    days = dt.date(2025, 3, 1), dt.date(2025, 3, 16)
    done = {"seq": 1, "changed_at": at(9), "op": "complete", "id": 1}
    for log, pending in ((rows(spark, CHANGE_SCHEMA), 16), (rows(spark, CHANGE_SCHEMA, done), 8)):
        got = dashboard_history(tasks, log, *days).collect()
        assert len(got) == 16 and sum(r.pending for r in got) == pending


def test_two_runs_leave_two_versions(spark, sf0001):
    for job in (jobs.apply_task_changes, jobs.add_tasks, jobs.upsert_task_records):
        out = tempfile.mkdtemp()
        first, second = job(spark, sf0001, out_dir=out), job(spark, sf0001, out_dir=out)
        assert snapshots.latest_version(spark, out) == 2 and snapshots.is_committed(spark, snapshots.version_path(out, 1))
        assert first.count() == second.count() > 0 and set(first.inputFiles()).isdisjoint(second.inputFiles())


def test_overdue_labels_follow_the_replayed_table(spark):
    task = {"title": "t", "status": "Pending", "due_date": dt.date(2025, 3, 5)}
    tasks = rows(spark, TASK_SCHEMA, *[{"id": i, **task} for i in range(1, 7)], {"id": 7, **task, "due_date": dt.date(2025, 3, 20)}, {"id": 8, **task, "due_date": dt.date(2025, 3, 20)})
    moved = {"title": "t", "status": "Pending", "due_date": dt.date(2025, 3, 25)}
    log = rows(spark, CHANGE_SCHEMA, *[{"seq": s, "changed_at": at(d), "op": op, "id": i, **f} for s, (i, d, op, f) in enumerate([
        (9, 1, "insert", moved), (2, 5, "complete", {}), (3, 6, "complete", {}), (4, 3, "complete", {}), (5, 5, "update", moved), (6, 5, "delete", {}), (8, 10, "complete", {})])])
    got = learn.risk_features(tasks, log, dt.date(2025, 3, 17)).collect()
    assert {r.id: r.label for r in got if not r.to_score} == {1: 1.0, 2: 0.0, 3: 1.0, 5: 0.0, 6: 0.0}
    assert {r.id for r in got if r.to_score} == {5, 7, 9}
