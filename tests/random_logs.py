"""Made-up tasks and click logs: few ids, so that tasks are often deleted, inserted again and clicked out of order."""

import datetime as dt
import random
import tempfile

from taskgrid.vocab import CHANGE_SCHEMA, DEPARTMENTS, PRIORITIES, STATUSES, TASK_SCHEMA

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
DAY = dt.date(2025, 3, 9)


def _fields(rng):
    day = lambda: rng.choice([None, DAY, DAY, DAY - dt.timedelta(days=rng.randint(1, 9)), DAY + dt.timedelta(days=rng.randint(1, 9))])
    return (f"task {rng.randint(1, 99)}", rng.choice([None, "", "text"]), rng.choice([None, "", *DEPARTMENTS[:3]]), rng.choice([None, "Ana", " ana "]), rng.choice([None, *PRIORITIES]),
            None, day(), day(), rng.choice([None, "On Hold", *STATUSES]), None)


def random_log(spark, seed, ids=12, clicks=160, hot=None):
    """(tasks, log): half the ids exist at the start; a tenth of the clicks arrive late and some twice."""
    rng = random.Random(seed)
    tasks = [(i, *_fields(rng), START, rng.choice([None, START])) for i in range(1, ids // 2 + 1)]
    log, at = [], START
    for seq in range(1, clicks + 1):
        at += dt.timedelta(minutes=rng.choice([0, 30, 90, 170]))
        op = rng.choice(["insert", "update", "update", "complete", "delete", "archive"])
        received = at + dt.timedelta(seconds=1) + (dt.timedelta(hours=rng.randint(1, 90)) if rng.random() < 0.1 else dt.timedelta())
        task = hot if hot and rng.random() < 0.5 else rng.randint(1, ids)
        log.append((seq, at, op, task, *(_fields(rng) if op in ("insert", "update") else (None,) * 10), received))
        if rng.random() < 0.05:
            log.append((*log[-1][:-1], received + dt.timedelta(hours=rng.randint(0, 30))))
    rng.shuffle(log)
    return table(spark, tasks, TASK_SCHEMA), table(spark, log, CHANGE_SCHEMA)


def table(spark, rows, schema):
    """The rows as one file, which later steps read faster than rows sent from Python."""
    path = tempfile.mkdtemp()
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def as_dicts(df):
    return [r.asDict() for r in df.collect()]
