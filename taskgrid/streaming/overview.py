"""The Dashboard page kept current from the rows that each batch changes.

All four panels are one table of lines (panel, position, label, value), written
at once, so a reader never sees panels of different moments.

Counters and the department chart take what the changed tasks no longer count
for from the last page and add what they count for now. The two short lists are
kept with a reserve of ``RESERVE`` tasks: every matching task up to the last
one of the reserve is in it, so tasks can leave and enter without a look at the
table. Only when fewer than ``SHOWN`` are left is the list read anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from taskgrid.functions.scoring import priority_rank
from taskgrid.operators.filters import due_on, overdue
from taskgrid.operators.metrics import DASHBOARD_COUNTERS, dashboard_counter_columns, department_counts, ranked_departments
from taskgrid.operators.ordering import top_k
from taskgrid.sources.snapshots import is_missing
from taskgrid.vocab import TASK_COLUMNS

SHOWN = 5
RESERVE = 100
LINES = "panel string, position long, label string, value long"
# ``whole``: the list holds every matching task. An empty list always does.
MEMBERS = "panel string, rank int, due_date date, id long, title string, whole boolean"


def _lists(as_of: dt.date) -> dict[str, Column]:
    """The short lists and which tasks belong to them; all of these have a due date."""
    return {"top_overdue": overdue(as_of), "top_due_today": due_on(as_of)}


def _first(tasks: DataFrame, panel: str, rule: Column, size: int) -> list[Row]:
    """The first tasks of a list, at most ``size``."""
    rows = top_k(tasks.where(rule), size).select(F.lit(panel).alias("panel"), priority_rank().alias("rank"), "due_date", "id", "title").collect()
    return sorted(rows, key=_place)


def _place(row: Row) -> tuple:
    return row["rank"], row["due_date"], row["id"]


def _lines(spark: SparkSession, counters: Row, departments: DataFrame, lists: dict[str, list]) -> DataFrame:
    lines = [("counters", i + 1, name, counters[name]) for i, name in enumerate(DASHBOARD_COUNTERS)]
    lines += [(panel, i + 1, r["title"], r["id"]) for panel, rows in lists.items() for i, r in enumerate(rows[:SHOWN])]
    chart = ranked_departments(departments).select(F.lit("active_by_department").alias("panel"), "position", F.col("department").alias("label"), F.col("active_tasks").alias("value"))
    return spark.createDataFrame(lines, LINES).unionByName(chart)


def dashboard_lines(tasks: DataFrame, as_of: dt.date) -> DataFrame:
    """The four panels of the Dashboard page, computed from the whole table."""
    lists = {panel: _first(tasks, panel, rule, SHOWN) for panel, rule in _lists(as_of).items()}
    return _lines(tasks.sparkSession, tasks.agg(*dashboard_counter_columns(as_of)).first(), department_counts(tasks), lists)


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The page that was published at ``path``, if any."""
    try:
        return spark.read.schema(LINES).parquet(f"{path}/page")
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return None


def _updated(panel: str, rule: Column, members: list[Row], gone: set[int], entered: DataFrame) -> tuple[list[Row], bool]:
    """The reserve of a list after a batch, and whether it holds every matching task."""
    whole = not members or members[0]["whole"]
    if not whole:
        last = members[-1]
        place = F.struct(priority_rank().alias("rank"), "due_date", "id")
        rule = rule & (place <= F.struct(F.lit(last["rank"]).alias("rank"), F.lit(last["due_date"]).alias("due_date"), F.lit(last["id"]).alias("id")))
    new = _first(entered, panel, rule, RESERVE + 1)
    rows = sorted([r for r in members if r["id"] not in gone] + new, key=_place)
    return rows[:RESERVE], whole and len(rows) <= RESERVE


def publish(stored: DataFrame, changes: DataFrame, table: DataFrame, as_of: dt.date, last: str | None, path: str) -> None:
    """Write the page of ``table`` to ``path``, from the page at ``last`` and the rows that changed since.

    ``stored`` is the table that ``last`` shows and ``changes`` leads from it to
    ``table`` (see ``row_changes``). Without a page at ``last`` everything is
    computed from ``table``.
    """
    spark = table.sparkSession
    page = None if last is None else published(spark, last)
    if page is None:
        counters, departments = table.agg(*dashboard_counter_columns(as_of)).first(), department_counts(table)
        reserves = {panel: None for panel in _lists(as_of)}
    else:
        entered = changes.where("change <> 'removed'").select(*TASK_COLUMNS)
        left = stored.join(changes.select("id"), "id", "left_semi")
        signed = left.withColumn("_n", F.lit(-1)).unionByName(entered.withColumn("_n", F.lit(1)))
        more = signed.agg(*dashboard_counter_columns(as_of, weight=F.col("_n"))).first()
        shown = {r["label"]: r["value"] for r in page.where("panel = 'counters'").collect()}
        counters = {name: shown[name] + more[name] for name in DASHBOARD_COUNTERS}
        charted = page.where("panel = 'active_by_department'").select(F.col("label").alias("department"), F.col("value").alias("active_tasks"))
        departments = charted.unionByName(department_counts(signed, F.col("_n"))).groupBy("department").agg(F.sum("active_tasks").alias("active_tasks")).where("active_tasks > 0")
        kept = spark.read.schema(MEMBERS).parquet(f"{last}/reserve").collect()
        gone = {r["id"] for r in changes.select("id").where(F.col("id").isin([r["id"] for r in kept])).collect()}
        reserves = {panel: _updated(panel, rule, sorted([r for r in kept if r["panel"] == panel], key=_place), gone, entered)
                    for panel, rule in _lists(as_of).items()}
    for panel, rule in _lists(as_of).items():
        if reserves[panel] is None or (len(reserves[panel][0]) < SHOWN and not reserves[panel][1]):
            rows = _first(table, panel, rule, RESERVE + 1)
            reserves[panel] = rows[:RESERVE], len(rows) <= RESERVE
    members = [(panel, r["rank"], r["due_date"], r["id"], r["title"], whole) for panel, (rows, whole) in reserves.items() for r in rows]
    spark.createDataFrame(members, MEMBERS).coalesce(1).write.mode("overwrite").parquet(f"{path}/reserve")
    _lines(spark, counters, departments, {panel: rows for panel, (rows, _) in reserves.items()}).write.mode("overwrite").parquet(f"{path}/page")
