"""Completion lives and cycle times agree with walking the click log in seq order."""

from taskgrid.plans.history import completion_cycles, department_cycle_time
from taskgrid.sources.tables import read_table


def _model(tasks, changes):
    state = {t["id"]: {"start": t["created_at"], "dept": t["department"], "done": False} for t in tasks}
    seen = {}
    for c in changes:
        seen.setdefault(c["seq"], c)
    lives = []
    for seq in sorted(seen):
        c = seen[seq]
        tid, op = c["id"], c["op"]
        if op == "insert" and tid not in state:
            state[tid] = {"start": c["changed_at"], "dept": c["department"], "done": False}
        elif op == "delete" and tid in state:
            del state[tid]
        elif op == "complete" and tid in state and not state[tid]["done"]:
            lives.append((tid, state[tid]["dept"], state[tid]["start"], c["changed_at"]))
            state[tid]["done"] = True
    return lives


def _key(row):
    return tuple(str(v) for v in row)


def test_completion_lives_match_the_model(spark, odd_dir):
    tasks, log = read_table(spark, odd_dir, "tasks"), read_table(spark, odd_dir, "task_changes")
    got = [(r["id"], r["department"], r["started_at"], r["completed_at"]) for r in completion_cycles(tasks, log, 256).collect()]
    want = _model([r.asDict() for r in tasks.collect()], [r.asDict() for r in log.collect()])
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_cycle_quantiles_are_members_near_their_rank(spark, sf001):
    tasks, log = read_table(spark, sf001, "tasks"), read_table(spark, sf001, "task_changes")
    lives = completion_cycles(tasks, log).collect()
    groups = {}
    for r in lives:
        groups.setdefault(r["department"], []).append(r["days"])
    got = {r["department"]: r for r in department_cycle_time(tasks, log).collect()}
    assert set(got) == set(groups)
    for dept, values in groups.items():
        assert got[dept]["completed"] == len(values)
        known = sorted(v for v in values if v is not None)
        if not known:
            continue
        for q, col in ((0.5, "median_days"), (0.9, "p90_days")):
            v = got[dept][col]
            assert v in known
            ranks = [i + 1 for i, x in enumerate(known) if x == v]
            assert min(abs(r - q * len(known)) for r in ranks) <= max(1, 0.01 * len(known)) + 1


def test_priority_escalations_do_not_depend_on_block_size(spark, sf001):
    from taskgrid.plans.history import priority_escalations

    tasks, log = read_table(spark, sf001, "tasks"), read_table(spark, sf001, "task_changes")
    big = sorted(map(tuple, priority_escalations(tasks, log).collect()))
    small = sorted(map(tuple, priority_escalations(tasks, log, block=16).collect()))
    assert big == small and len(big) > 0
