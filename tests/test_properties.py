"""Laws between operators, and random click logs checked against the sequential model."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F
from replay_model import replay

from taskgrid import jobs
from taskgrid.operators import cards, changes as ch, metrics
from taskgrid.operators.filters import overdue
from taskgrid.sources import records
from taskgrid.sources.tables import read_table
from taskgrid.vocab import CHANGE_SCHEMA, TASK_SCHEMA

AS_OF = dt.date(2025, 3, 17)


def test_tabs_partition_the_table(spark, sf001):
    tasks = read_table(spark, sf001, "tasks")
    tabs = cards.split_by_completion(tasks)
    assert tabs.count() == tasks.count()
    counts = {r["tab"]: r["count"] for r in tabs.groupBy("tab").count().collect()}
    assert counts["completed"] == tasks.where(F.col("status") == "Completed").count()


def test_overdue_counter_laws(spark, odd_dir):
    tasks = read_table(spark, odd_dir, "tasks")
    counters = metrics.dashboard_counters(tasks, AS_OF).first()
    flagged = cards.overdue_flags(tasks, AS_OF).where("overdue").count()
    assert counters["overdue"] == flagged
    listed = tasks.where(overdue(AS_OF)).count()
    null_status_late = tasks.where(F.col("status").isNull() & (F.col("due_date") < F.lit(AS_OF))).count()
    assert counters["overdue"] - listed == null_status_late
    per_dept = metrics.dashboard_by_department(tasks, AS_OF).agg(*[F.sum(c).alias(c) for c in metrics.DASHBOARD_COUNTERS]).first()
    assert tuple(per_dept) == tuple(counters)
    calendar = metrics.due_date_calendar(tasks, AS_OF).agg(F.sum("open_tasks")).first()[0]
    assert calendar == counters["due_week"]


def test_json_export_reads_like_the_parquet_one(spark, sf001):
    raw = read_table(spark, sf001, "task_records")
    path = os.path.join(tempfile.mkdtemp(prefix="records-"), "json")
    raw.write.json(path)
    from_json = records.ingest_records(records.read_task_records(spark, path))
    assert sorted(map(tuple, from_json.collect())) == sorted(map(tuple, records.ingest_records(raw).collect()))


def _random_scenarios(seed: int, count: int):
    """Invented tasks and click logs: many small universes with their own ids."""
    rng = random.Random(seed)
    t0 = dt.datetime(2025, 3, 1)
    tasks, log, seq = [], [], 0
    for s in range(count):
        ids = [s * 100 + i for i in range(1, 6)]
        for i in ids[:3]:
            tasks.append((i, f"t{i}", None, "HR", "Ana", "Low", None, None, None, rng.choice(["Pending", None, "Done"]),
                          None, t0, t0))
        for _ in range(rng.randint(0, 25)):
            seq += 1
            op = rng.choice(["insert", "update", "complete", "delete", "update", "archive"])
            tid = rng.choice(ids)
            at = t0 + dt.timedelta(minutes=seq)
            fields = ((f"v{seq}", None, "HR", "Ben", rng.choice(["High", None]), None, None, None,
                       rng.choice(["In Progress", None]), "") if op in ("insert", "update") else (None,) * 10)
            row = (seq, at, op, tid) + fields + (at,)
            log.append(row)
            if rng.random() < 0.1:
                log.append(row)
    rng.shuffle(log)
    return tasks, log


def test_random_logs_match_the_sequential_model(spark):
    tasks_rows, log_rows = _random_scenarios(20250317, 60)
    tasks = spark.createDataFrame(tasks_rows, TASK_SCHEMA)
    log = spark.createDataFrame(log_rows, CHANGE_SCHEMA)
    want, effective = replay([r.asDict() for r in tasks.collect()], [r.asDict() for r in log.collect()])
    for block in (1 << 20, 7):
        got = {r["id"]: r.asDict() for r in ch.apply_changes(tasks, log, block).collect()}
        assert got == want
        audit = {r["seq"]: r["effective"] for r in ch.change_audit(tasks, log, block).collect()}
        assert audit == effective


def test_insert_ids_continue_the_sequence(spark, sf001):
    ids = jobs.insert_tasks(spark, sf001).orderBy("submission_id").collect()
    top = read_table(spark, sf001, "tasks").agg(F.max("id")).first()[0]
    assert [r["id"] for r in ids] == list(range(top + 1, top + 1 + len(ids)))


def test_patches_overwrite_only_supplied_columns(spark):
    import pytest
    from edge_rows import NOW, edge_tasks

    from taskgrid.operators.changes import DuplicatePatchError, apply_patches

    tasks = edge_tasks(spark)
    # Invented patches: one sets a status, one clears an assignee, one names an unknown task.
    patches = spark.createDataFrame([(1, "Completed", "Ana"), (4, "Pending", None), (99, "Pending", "x")],
                                    "id long, status string, assigned_to string")
    out = {r["id"]: r for r in apply_patches(tasks, patches, NOW).collect()}
    assert len(out) == 12
    assert out[1]["status"] == "Completed" and out[1]["title"] == "Pay invoice" and out[1]["updated_at"] == NOW
    assert out[4]["assigned_to"] is None and out[4]["priority"] == "Low"
    assert out[2]["updated_at"] != NOW
    with pytest.raises(DuplicatePatchError):
        apply_patches(tasks, patches.unionByName(patches.limit(1)), NOW)


def test_records_in_a_json_text_column(spark, sf001):
    raw = read_table(spark, sf001, "task_records")
    as_text = raw.select(F.to_json(F.struct(*raw.columns)).alias("payload"))
    parsed = records.parse_task_records(as_text, "payload")
    assert sorted(map(tuple, records.ingest_records(parsed).collect())) == sorted(
        map(tuple, records.ingest_records(raw).collect()))


def test_last_before_matches_a_brute_force_scan(spark):
    from taskgrid.operators.changes import last_before

    # Invented events: keys with many rows, values on some rows, repeated seq copies.
    rng = random.Random(99)
    rows = []
    for seq in range(1, 600):
        key = rng.choice([1, 1, 1, 2, 3, 4])
        value = rng.choice([None, None, rng.randint(0, 9)])
        rows.append((seq, key, value))
        if rng.random() < 0.05:
            rows.append((seq, key, value))
    df = spark.createDataFrame(rows, "seq long, id long, v int")
    want = {}
    for seq, key, _ in rows:
        earlier = [(s, v) for s, k, v in rows if k == key and s < seq and v is not None]
        want[(seq, key)] = max(earlier)[1] if earlier else None
    for block in (1, 3, 1 << 20):
        got = {(r["seq"], r["id"]): r["_before"] for r in last_before(df, F.col("v"), block).collect()}
        assert got == want
