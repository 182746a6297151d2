"""Unicode stripping, export round trips and snapshot writes."""

import datetime as dt
import os
import tempfile

import pytest
from edge_rows import AS_OF, edge_tasks
from pyspark.sql import functions as F

from taskgrid.functions.text import is_blank, strip_text
from taskgrid.sources import snapshots
from taskgrid.sources.export import export_report, read_report
from taskgrid.sources.tables import TaskTableError, check_task_constraints, read_tasks
from taskgrid.vocab import TASK_SCHEMA


def test_strip_matches_python_str_strip(spark):
    # Invented strings with every kind of surrounding whitespace, and characters that are not whitespace.
    samples = ["  a b  ", " x　", "\t\n\r\x0b\x0cy\x1c\x1d\x1e\x1f", " z ", "​keep​",
               "\u0085n ", "    w", "", "   ", "inner  space", "é"]
    df = spark.createDataFrame([(s,) for s in samples] + [(None,)], "t string")
    rows = df.select("t", strip_text("t").alias("s"), is_blank("t").alias("b")).collect()
    for r in rows:
        if r["t"] is None:
            assert r["s"] is None and r["b"] is True
        else:
            assert r["s"] == r["t"].strip(), repr(r["t"])
            assert r["b"] == (r["t"].strip() == "")


def test_csv_export_round_trip_keeps_nulls_blanks_and_padding(spark):
    # Invented rows with the values a CSV file most easily loses.
    rows = [
        (1, "", None, " padded ", "line\nbreak", '"quoted", comma', None, None, None, "\\N-like", "", None, None),
        (2, "  ", "", None, "Zoë 😀", "Urgent", dt.date(2024, 1, 15), None, None, None, None,
         dt.datetime(2024, 1, 15, 12, 0, 0, 123456), dt.datetime(2024, 1, 15, 12, 0, 0)),
    ]
    df = spark.createDataFrame(rows, TASK_SCHEMA).withColumn("position", F.col("id"))
    out = tempfile.mkdtemp(prefix="export-")
    path = export_report(df, out, "office_tasks", AS_OF)
    assert os.path.basename(path) == "office_tasks_2024-01-15"
    back = read_report(spark, path, TASK_SCHEMA)
    assert back.columns == df.drop("position").columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.drop("position").collect()))


def test_write_task_snapshot_creates_only_when_absent(spark, sf0001):
    tasks = read_tasks(spark, os.path.join(sf0001, "tasks.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="snap-"), "tasks")
    first = snapshots.write_task_snapshot(tasks, target)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, tasks.collect()))
    again = snapshots.write_task_snapshot(tasks.limit(3), target)
    assert again.count() == tasks.count()


def test_constraint_violations_fail(spark):
    good = edge_tasks(spark)
    check_task_constraints(good)
    with pytest.raises(TaskTableError):
        check_task_constraints(good.unionByName(good.where("id = 3")))
    with pytest.raises(TaskTableError):
        check_task_constraints(good.withColumn("title", F.when(F.col("id") == 4, None).otherwise(F.col("title"))))
    target = os.path.join(tempfile.mkdtemp(prefix="snap-"), "bad")
    with pytest.raises(TaskTableError):
        snapshots.write_task_snapshot(good.unionByName(good.where("id = 3")), target)
    assert not snapshots.is_committed(spark, target)
