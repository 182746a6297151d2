"""Saved requests run in one pass agree with evaluating each request on its own."""

import datetime as dt
import re

from pyspark.sql import functions as F
from random_logs import table

from taskgrid.plans.worklists import batch_worklists, needed_text, prepare_requests, request_candidates, worklist_request_counts
from taskgrid.sources.tables import read_table
from taskgrid.vocab import REQUEST_SCHEMA

RANK = {"Urgent": 1, "High": 2, "Medium": 3, "Low": 4}


def _expected(tasks, requests):
    pairs, counts = [], {}
    for r in requests:
        pat, valid = None, True
        if r["search"]:
            try:
                pat = re.compile(r["search"].lower())
            except re.error:
                valid = False
        if not valid:
            counts[r["request_id"]] = (False, None, None)
            continue
        hits = []
        for t in tasks:
            ok = all(r[c] in (None, "", "All") or t[c] == r[c] for c in ("status", "priority", "department", "assigned_to"))
            d, st = t["due_date"], t["status"]
            open_list = st is not None and st not in ("Completed", "Cancelled")
            ok &= not r["due_today"] or d == r["as_of"]
            ok &= not r["overdue"] or (d is not None and d < r["as_of"] and open_list)
            ok &= not r["due_this_week"] or (d is not None and r["as_of"] <= d <= r["as_of"] + dt.timedelta(7) and open_list)
            if pat is not None:
                ok &= any(t[c] is not None and pat.search(t[c].lower()) for c in ("title", "description", "assigned_to"))
            if ok:
                hits.append(t)
        hits.sort(key=lambda t: (RANK.get(t["priority"], 5), t["due_date"] is None, t["due_date"] or dt.date.min, t["id"]))
        pairs += [(r["request_id"], i + 1, t["id"]) for i, t in enumerate(hits)]
        counts[r["request_id"]] = (True, sum(t["status"] != "Completed" for t in hits),
                                   sum(t["status"] == "Completed" for t in hits))
    return pairs, counts


def test_batch_worklists_match_one_request_at_a_time(spark, sf001):
    tasks, reqs = read_table(spark, sf001, "tasks"), read_table(spark, sf001, "worklist_requests")
    want_pairs, want_counts = _expected([r.asDict() for r in tasks.collect()], [r.asDict() for r in reqs.collect()])
    assert sorted(map(tuple, batch_worklists(tasks, reqs).collect())) == sorted(want_pairs)
    got_counts = {r[0]: tuple(r)[1:] for r in worklist_request_counts(tasks, reqs).collect()}
    assert got_counts == want_counts


def test_text_that_a_pattern_needs(spark):
    given = {"invoice": 7, "abc": 0, "abcd*": 0, "abcde*": 4, "abcd+": 4, "abcd{2}ef": 0, "ab.{3}cdef": 4, "x{1000}": 0, "abcd|efgh": 0, "(abcd)?": 0, "[abcd]": 0, "\\wabcd": 0, "^due in$": 6, "a.b?cdéf": 4, "": 0}
    rows = spark.createDataFrame([(p,) for p in given], "p string").select("p", needed_text(F.col("p")).alias("t")).collect()
    for r in rows:
        assert (r.t is not None) == (given[r.p] > 0) and (r.t is None or (len(r.t) == 4 and r.t in r.p)), r


def test_fifty_thousand_searches_meet_few_tasks(spark, sf0001):
    tasks = read_table(spark, sf0001, "tasks").orderBy("id").limit(60)
    found = [r.asDict() for r in tasks.collect()]
    words = [t["title"][i % 9 : i % 9 + 6] for i, t in enumerate(found * 2) if t["title"][:15].replace("-", "").replace(" ", "").replace("#", "").isalnum()]
    asked = [{"request_id": i, "as_of": dt.date(2025, 3, 17), "search": words[i // 100] if i % 100 == 0 and i // 100 < len(words) else f"order {i}", "due_today": False, "overdue": i % 3 == 0, "due_this_week": False}
             for i in range(50_000)]
    requests = table(spark, [tuple(a.get(f.name) for f in REQUEST_SCHEMA) for a in asked], REQUEST_SCHEMA)
    low = [(t, "\n".join(t[c] or "" for c in ("title", "description", "assigned_to")).lower()) for t in found]
    is_late = lambda t: t["due_date"] is not None and t["due_date"] < dt.date(2025, 3, 17) and t["status"] not in (None, "Completed", "Cancelled")
    want = sorted((a["request_id"], t["id"]) for a in asked for t, text in low if a["search"].lower() in text and (not a["overdue"] or is_late(t)))
    assert len(want) > 50 and sorted((r.request_id, r.id) for r in batch_worklists(tasks, requests).collect()) == want
    assert request_candidates(tasks, prepare_requests(requests)).count() < 0.05 * len(asked) * len(found)
