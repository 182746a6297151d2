"""The stored table and the live page, updated from new clicks alone, equal a full replay."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from random_logs import DAY, START, as_dicts, random_log, table
from replay_model import replay

from taskgrid import jobs
from taskgrid.operators import metrics
from taskgrid.plans import pages, refresh, views
from taskgrid.sources import snapshots
from taskgrid.streaming import changes as streams
from taskgrid.streaming import overview
from taskgrid.vocab import TASK_COLUMNS


@pytest.mark.parametrize("seed", range(2))
def test_each_night_takes_up_only_new_clicks(spark, seed):
    tasks, log = random_log(spark, seed)
    root, start, clicks = tempfile.mkdtemp(), as_dicts(tasks), as_dicts(log)
    nights = [START + dt.timedelta(days=d) for d in (3, 5, 5, 9, 40)]
    until = lambda night: log.where(F.col("received_at") < F.lit(night))
    refresh.first_table(tasks, until(nights[0]), snapshots.version_path(root, 1), before=nights[0])
    state, _ = replay(start, [c for c in clicks if c["received_at"] < nights[0].replace(tzinfo=None)])
    for night in nights[1:]:
        changed = as_dicts(refresh.refresh(spark, root, tasks, until(night)))
        want, _ = replay(start, [c for c in clicks if c["received_at"] < night.replace(tzinfo=None)])
        assert {c["id"]: c["change"] for c in changed} == {
            i: "removed" if i not in want else "added" if i not in state else "changed" for i in state.keys() | want.keys() if state.get(i) != want.get(i)}
        for c in changed:
            state.pop(c["id"], None)
            if c.pop("change") != "removed":
                state[c["id"]] = c
        stored = snapshots.read_snapshot(spark, snapshots.version_path(root, snapshots.latest_version(spark, root)))
        assert state == want == {r["id"]: r for r in as_dicts(stored)}
    newest = snapshots.latest_version(spark, root)
    assert refresh.refresh(spark, root, tasks, log).isEmpty() and snapshots.latest_version(spark, root) == newest


def test_nightly_refresh_builds_on_the_last_night(spark):
    tasks, log = random_log(spark, 11)
    root = tempfile.mkdtemp()
    early = log.where(F.col("received_at") < F.lit(START + dt.timedelta(days=4)))
    pages.nightly_refresh(spark, tasks, early, root, DAY - dt.timedelta(days=1))
    pages.nightly_refresh(spark, tasks, log, root, DAY)
    want, _ = replay(as_dicts(tasks), as_dicts(log))
    assert {r["id"]: r for r in as_dicts(snapshots.read_snapshot(spark, f"{root}/snapshot/{DAY}"))} == want
    assert not spark.read.parquet(f"{root}/snapshot/{DAY}/changes").isEmpty()


def test_refresh_needs_a_stored_table(spark, sf0001):
    with pytest.raises(FileNotFoundError):
        refresh.refresh(spark, tempfile.mkdtemp(), *random_log(spark, 1, clicks=3))
    root = tempfile.mkdtemp()
    assert not jobs.refresh_from_new_changes(spark, sf0001, store_dir=root).isEmpty()
    assert jobs.refresh_from_new_changes(spark, sf0001, store_dir=root).isEmpty()


def page_of(tasks):
    """The four panels from the jobs that compute each of them alone."""
    counters = metrics.dashboard_counters(tasks, DAY).first()
    lines = [("counters", i + 1, c, counters[c]) for i, c in enumerate(metrics.DASHBOARD_COUNTERS)]
    for name, panel in (("top_overdue", views.top_overdue(tasks, DAY)), ("top_due_today", views.top_due_today(tasks, DAY))):
        lines += [(name, r.position, r.title, r.id) for r in panel.collect()]
    return sorted(lines + [("active_by_department", r.position, r.department, r.active_tasks) for r in metrics.active_by_department(tasks).collect()])


@pytest.mark.parametrize(("seed", "reserve"), [(21, 6), (22, 100)])
def test_live_page_equals_the_whole_page_after_every_batch(spark, monkeypatch, seed, reserve):
    # With a reserve of six, members leave often enough for the lists to be read anew.
    monkeypatch.setattr(overview, "RESERVE", reserve)
    tasks, log = random_log(spark, seed, ids=60, clicks=240)
    store = streams.ChangeStore(spark, tempfile.mkdtemp())
    store.init_base(tasks)
    rows = sorted(log.collect(), key=lambda r: r.received_at)
    parts = [table(spark, rows[i * 60 : i * 60 + 60], log.schema) for i in range(4)]
    for batch_id in range(4):
        for _ in range(2 if batch_id == 2 else 1):  # the third batch is repeated, as after a stop
            streams.apply_batch(store, parts[batch_id], batch_id, overview_of=DAY)
        assert sorted(map(tuple, overview.published(spark, store.overview(DAY, batch_id)).collect())) == page_of(store.latest())
    assert store.latest().columns == list(TASK_COLUMNS)


def test_live_page_goes_on_with_files_that_land_later(spark):
    tasks, log = random_log(spark, 31, ids=40)
    landing, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    want = []
    for part in ("seq <= 90", "seq > 90"):
        log.where(part).coalesce(1).write.mode("append").parquet(landing)
        page = streams.live_overview(spark, landing, tasks, root, DAY)
        state, _ = replay(as_dicts(tasks), as_dicts(spark.read.schema(log.schema).parquet(landing)))
        want = page_of(spark.createDataFrame([tuple(r[c] for c in TASK_COLUMNS) for r in state.values()], tasks.schema))
        assert sorted(map(tuple, page.collect())) == want
    assert want
