"""Approximate counters stay within their error bars; learned helpers meet their quality bars."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from taskgrid import jobs
from taskgrid.functions.text import is_blank
from taskgrid.functions.status import open_sql
from taskgrid.operators import learn
from taskgrid.operators.changes import apply_changes
from taskgrid.sources.tables import read_table
from taskgrid.vocab import CHANGE_SCHEMA, DEPARTMENTS, TASK_SCHEMA


def test_approx_assignee_count_within_five_percent(spark, sf001):
    tasks = read_table(spark, sf001, "tasks")
    exact = {r[0]: r[1] for r in tasks.groupBy("department").agg(
        F.countDistinct(F.when(~is_blank("assigned_to"), F.col("assigned_to")))).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_assignee_count(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_days_late_quantiles_are_members_near_the_true_rank(spark, sf001):
    got = {r["department"]: r for r in jobs.approx_days_late_quantiles(spark, sf001).collect()}
    late = jobs.overdue_tasks(spark, sf001).select("department", F.datediff(F.lit("2025-03-17"), "due_date").alias("d"))
    groups = {}
    for r in late.collect():
        groups.setdefault(r["department"], []).append(r["d"])
    assert set(groups) == set(got)
    for dept, values in groups.items():
        values.sort()
        n = len(values)
        assert got[dept]["overdue_tasks"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[dept][col]
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1


def test_department_suggestions_on_held_out_rows(spark, sf001):
    labelled = learn.labelled_departments(read_table(spark, sf001, "tasks"))
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = learn.fit_department_model(train)
    pred = model.predict(test)
    accuracy = pred.select(F.avg((F.col("suggested_department") == F.col("department")).cast("double"))).first()[0]
    assert accuracy >= 0.8
    out = jobs.suggest_department(spark, sf001)
    assert out.where(~F.col("suggested_department").isin(*DEPARTMENTS)).isEmpty()


def test_overdue_risk_scores_every_open_task_that_is_not_yet_due(spark, sf001):
    current = apply_changes(read_table(spark, sf001, "tasks"), read_table(spark, sf001, "task_changes"))
    ahead = current.where(open_sql() & (F.col("due_date") >= F.lit(jobs.DEFAULT_AS_OF))).select("id", "due_date")
    risk = jobs.predict_overdue_risk(spark, sf001)
    assert risk.where((F.col("risk") < 0) | (F.col("risk") > 1)).isEmpty()
    assert sorted(map(tuple, risk.select("id", "due_date").collect())) == sorted(map(tuple, ahead.collect()))


def test_overdue_risk_is_learned_on_held_out_rows(spark):
    # Made-up tasks: nine in ten of those with high priority are completed on their due day, and one in ten of the others.
    due = dt.date(2025, 3, 5)
    made = [{"id": i, "title": "t", "status": "Pending", "due_date": due, "priority": "High" if i % 2 else "Low"} for i in range(1000)]
    tasks = spark.createDataFrame([tuple(m.get(f.name) for f in TASK_SCHEMA) for m in made], TASK_SCHEMA)
    clicks = [{"seq": i, "id": i, "op": "complete", "changed_at": dt.datetime(2025, 3, 5, 9)} for i in range(1000) if (i // 2 % 10 > 0) == (i % 2 > 0)]
    clicks.append({"seq": 2000, "id": 2000, "op": "delete", "changed_at": dt.datetime(2025, 3, 1, 9)})
    log = spark.createDataFrame([tuple(c.get(f.name) for f in CHANGE_SCHEMA) for c in clicks], CHANGE_SCHEMA)
    train, test = learn.risk_features(tasks, log, jobs.DEFAULT_AS_OF).randomSplit([0.8, 0.2], seed=5)
    assert BinaryClassificationEvaluator(labelCol="label").evaluate(learn.fit_risk_model(train).transform(test)) > 0.8
