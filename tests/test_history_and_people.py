"""Task versions, backlog flow, double submits and unified names against one-row-at-a-time models, on made-up rows."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from random_logs import START, as_dicts, random_log, table
from replay_model import replay

from taskgrid.operators.people import unify_assignees
from taskgrid.operators.submissions import double_submits
from taskgrid.operators.versions import task_versions
from taskgrid.plans.history import backlog_flow
from taskgrid.vocab import SUBMISSION_SCHEMA, TASK_COLUMNS, TASK_SCHEMA


def versions_one_by_one(tasks, changes):
    """Replays ever longer logs and notes how each click that takes effect leaves its task."""
    out, number = {}, Counter()
    for t in tasks:
        number[t["id"]] = 1
        out[t["id"], 1] = dict(t, from_seq=None, to_seq=None, valid_from=None, valid_to=None)
    state, current = {t["id"]: dict(t) for t in tasks}, {t["id"]: 1 for t in tasks}
    _, effective = replay(tasks, changes)
    for c in sorted({c["seq"]: c for c in changes}.values(), key=lambda c: c["seq"]):
        if not effective[c["seq"]]:
            continue
        i = c["id"]
        if i in current:
            out[i, current.pop(i)].update(to_seq=c["seq"], valid_to=c["changed_at"])
        after, _ = replay([state[i]] if i in state else [], [c])
        state.pop(i, None)
        if after:
            state[i] = after[i]
            number[i] += 1
            current[i] = number[i]
            out[i, number[i]] = dict(after[i], from_seq=c["seq"], valid_from=c["changed_at"], to_seq=None, valid_to=None)
    return out


@pytest.mark.parametrize(("seed", "block", "hot"), [(1, 1 << 20, None), (2, 7, 3), (3, 64, 9)])
def test_versions_equal_a_step_by_step_replay(spark, seed, block, hot):
    # Task 3 exists at the start, task 9 does not; each gets half of all clicks, spread over many blocks.
    tasks, log = random_log(spark, seed, hot=hot)
    got = {(r["id"], r.pop("version")): r for r in as_dicts(task_versions(tasks, log, block))}
    assert got == versions_one_by_one(as_dicts(tasks), as_dicts(log))
    final, _ = replay(as_dicts(tasks), as_dicts(log))
    assert {i: {c: r[c] for c in TASK_COLUMNS} for (i, _), r in got.items() if r["to_seq"] is None} == final


@pytest.mark.parametrize("seed", [5, 6])
def test_backlog_flow_compares_the_tables_of_two_day_ends(spark, seed):
    tasks, log = random_log(spark, seed, ids=40, clicks=200)
    first, last = dt.date(2025, 3, 2), dt.date(2025, 3, 12)
    got = {(r.day, r.department): tuple(r)[2:] for r in backlog_flow(tasks, log, first, last, block=32).collect()}
    clicks, start = as_dicts(log), as_dicts(tasks)
    want = {}
    is_open = lambda t: t is not None and t["status"] not in ("Completed", "Cancelled")
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(days=n)
        a, b = (replay(start, [c for c in clicks if c["changed_at"].date() < d])[0] for d in (day, day + dt.timedelta(days=1)))
        for dept in {t["department"] for t in [*a.values(), *b.values()] if is_open(t)}:
            was, now = ({i for i, t in s.items() if is_open(t) and t["department"] == dept} for s in (a, b))
            done = sum(i in b and b[i]["status"] == "Completed" for i in was - now)
            want[day, dept] = len(was), len(now - was), len(was - now), done, len(now)
    assert got == want


def test_double_submits_follow_chains_across_blocks(spark):
    rng = random.Random(8)
    forms = [("Call", "Ana"), ("call", "Ana"), ("Call", "Ana "), ("Call", None), ("Call", "")]
    sent, at = [], START.replace(tzinfo=None)
    for i in rng.sample(range(1, 1000), 400):
        at += dt.timedelta(seconds=rng.choice([0, 1, 4, 10, 11, 60]), microseconds=rng.choice([0, 0, 1]))
        sent.append((at, i, rng.choice([forms[0], *forms])))
    rows = [dict(submission_id=i, submitted_at=a, title=f[0], assigned_to=f[1]) for a, i, f in sent]
    subs = table(spark, [tuple(r.get(c.name) for c in SUBMISSION_SCHEMA) for r in rows], SUBMISSION_SCHEMA)
    want, last = {}, {}
    for a, i, form in sorted(sent):
        before, first = last.get(form, (dt.datetime.min, None))
        if a - before <= dt.timedelta(seconds=10):
            want[i] = first
        else:
            first = i
        last[form] = a, first
    assert len(want) > 50
    for block in (3600, 15, 5):
        assert dict(map(tuple, double_submits(subs, 10, block).collect())) == want


def test_everybody_gets_the_usual_spelling(spark):
    names = [" Ana Bel", "ana bel", "Ana Bel ", "Zoë", "ZOË", "zoe", None, "", "\t ", "ana  bel", "ΟΔΟΣ", "Οδος"] + ["Front Office"] * 30 + ["front office　"] * 2
    given = [dict(id=i, title="t", assigned_to=n) for i, n in enumerate(names)]
    tasks = table(spark, [tuple(r.get(c) for c in TASK_COLUMNS) for r in given], TASK_SCHEMA)
    groups = {}
    for n in names:
        groups.setdefault((n or "").strip().lower(), Counter())[(n or "").strip()] += 1
    usual = {k: min(c, key=lambda s: (-c[s], s)) or None for k, c in groups.items()}
    got = unify_assignees(tasks)
    assert dict(map(tuple, got.collect())) == {i: usual[(n or "").strip().lower()] for i, n in enumerate(names)}
    again = unify_assignees(got.withColumnRenamed("assignee", "assigned_to"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))


def test_rare_names_are_found_beside_busy_ones(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 3000, " Desk").when(F.col("id") % 2 == 0, F.concat(F.lit("P"), F.col("id").cast("string"))).alias("assigned_to"))
    got = unify_assignees(rows)
    assert got.join(rows, "id").where(~F.col("assignee").eqNullSafe(F.trim("assigned_to"))).isEmpty() and got.count() == 5000
