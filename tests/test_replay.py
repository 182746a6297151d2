"""The click-log replay equals a one-change-at-a-time model, also with tiny scan blocks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from replay_model import replay

from taskgrid.operators import changes as ch
from taskgrid.plans.history import dashboard_history
from taskgrid.operators.metrics import dashboard_counters
from taskgrid.sources.tables import read_table
from taskgrid.vocab import CHANGE_SCHEMA, TASK_SCHEMA

T0 = dt.datetime(2025, 3, 1, 9, 0, 0)


def _task(tid, title, status="Pending"):
    return (tid, title, None, "HR", "Ana", "High", None, None, None, status, None, T0, T0)


def _change(seq, op, tid, title=None, status=None, minutes=0):
    at = T0 + dt.timedelta(minutes=seq + minutes)
    fields = (title, None, "HR", "Ben", "Low", None, None, None, status, "") if op in ("insert", "update") else (None,) * 10
    return (seq, at, op, tid) + fields + (at,)


def _check(spark, tasks, changes, block):
    got = {r["id"]: r.asDict() for r in ch.apply_changes(tasks, changes, block).collect()}
    want, effective = replay([r.asDict() for r in tasks.collect()], [r.asDict() for r in changes.collect()])
    assert got == want
    audit = {r["seq"]: r["effective"] for r in ch.change_audit(tasks, changes, block).collect()}
    assert audit == effective


@pytest.mark.parametrize("block", [1 << 20, 3])
def test_hand_made_sequences(spark, block):
    # Invented tasks and clicks covering the order-sensitive cases.
    tasks = spark.createDataFrame([_task(1, "one"), _task(2, "two", "Cancelled"), _task(3, "three")], TASK_SCHEMA)
    log = [
        _change(1, "update", 9, "before insert"),  # 9 does not exist yet: ignored
        _change(2, "insert", 9, "nine", "Not Started"),
        _change(3, "update", 9, "nine edited", "In Progress"),
        _change(4, "insert", 10, "ten", "Pending"),
        _change(5, "delete", 10),
        _change(6, "update", 10, "after delete"),  # ignored
        _change(7, "insert", 10, "ten again", "Pending"),  # re-created
        _change(8, "complete", 2),  # Cancelled becomes Completed
        _change(9, "update", 1, "one edited", None),  # null status clears it
        _change(10, "complete", 1),
        _change(11, "insert", 3, "duplicate insert"),  # 3 exists: ignored
        _change(12, "delete", 3),
        _change(13, "delete", 3),  # already gone: ignored
        _change(14, "archive", 1),  # unknown operation: ignored
        _change(15, "complete", 99),  # unknown id: ignored
    ]
    log.append(log[2])  # an exact replayed copy of seq 3
    changes = spark.createDataFrame(log, CHANGE_SCHEMA)
    _check(spark, tasks, changes, block)
    final = {r["id"]: r for r in ch.apply_changes(tasks, changes, block).collect()}
    assert set(final) == {1, 2, 9, 10}
    assert final[1]["status"] == "Completed" and final[1]["title"] == "one edited"
    assert final[10]["title"] == "ten again" and final[10]["created_at"] == T0 + dt.timedelta(minutes=7)


@pytest.mark.parametrize("block", [1 << 20, 512])
def test_replay_of_the_click_log(spark, sf001, block):
    _check(spark, read_table(spark, sf001, "tasks"), read_table(spark, sf001, "task_changes"), block)


def test_replay_of_odd_rows(spark, odd_dir):
    _check(spark, read_table(spark, odd_dir, "tasks"), read_table(spark, odd_dir, "task_changes"), 1 << 20)


def test_replay_does_not_depend_on_partitioning(spark, sf001):
    tasks, log = read_table(spark, sf001, "tasks"), read_table(spark, sf001, "task_changes")
    a = ch.apply_changes(tasks, log).collect()
    b = ch.apply_changes(tasks.repartition(3), log.repartition(17, "seq")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_snapshot_at_time_ignores_later_changes(spark, sf001):
    tasks, log = read_table(spark, sf001, "tasks"), read_table(spark, sf001, "task_changes")
    t = dt.datetime(2025, 3, 8)
    got = ch.snapshot_at(tasks, log, t)
    want, _ = replay([r.asDict() for r in tasks.collect()], [r.asDict() for r in log.where(F.col("changed_at") <= t).collect()])
    assert {r["id"]: r.asDict() for r in got.collect()} == want


def test_dashboard_history_equals_day_by_day_replay(spark, sf001):
    tasks, log = read_table(spark, sf001, "tasks"), read_table(spark, sf001, "task_changes")
    hist = {r["day"]: tuple(r)[1:] for r in dashboard_history(tasks, log).collect()}
    assert len(hist) == 16
    for day in (dt.date(2025, 3, 1), dt.date(2025, 3, 9), dt.date(2025, 3, 16)):
        cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        snap = ch.apply_changes(tasks, log.where(F.col("changed_at") < cutoff))
        assert tuple(dashboard_counters(snap, day).first()) == hist[day]


def test_bulk_mutations(spark, sf001):
    tasks, log = read_table(spark, sf001, "tasks"), read_table(spark, sf001, "task_changes")
    deleted = ch.delete_tasks(tasks, ch.ops(log, "delete"))
    assert deleted.join(ch.ops(log, "delete"), "id", "left_semi").isEmpty()
    done = ch.complete_tasks(tasks, ch.ops(log, "complete"))
    assert done.count() == tasks.count()
    assert done.join(ch.ops(log, "complete"), "id", "left_semi").where(F.col("status") != "Completed").isEmpty()


def test_hot_task_with_a_third_of_the_log(spark):
    # Invented log: task 1 receives a third of all changes, toggled between
    # deleted and present many times, with replayed copies and shuffled arrival.
    import random

    rng = random.Random(7)
    tasks = spark.createDataFrame([_task(1, "hot"), _task(2, "cold")], TASK_SCHEMA)
    rows, seq = [], 0
    for i in range(3000):
        seq += 1
        if i % 3 == 0:
            op = rng.choice(["insert", "delete", "update", "complete"])
            rows.append(_change(seq, op, 1, f"hot {seq}", rng.choice(["Pending", None])))
        else:
            tid = rng.randint(2, 400)
            rows.append(_change(seq, rng.choice(["insert", "update", "complete", "delete"]), tid, f"t{seq}"))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    rng.shuffle(rows)
    changes = spark.createDataFrame(rows, CHANGE_SCHEMA)
    _check(spark, tasks, changes, block=64)
