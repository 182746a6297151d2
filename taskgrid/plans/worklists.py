"""Running many saved Task List requests against the task table in one pass.

Each saved request is a filter spec with its own day. Tasks and requests are
joined on one of the values that a request fixes (assignee, department, status
or priority). A request that fixes none, but searches for a pattern that only
text with certain characters in a row can match, is joined on GRAM of these. So a request
meets only the tasks that can match it. Its other filters are then checked,
and the pattern runs last, on the text of the tasks that are left. One plan
serves any number of requests; Spark broadcasts them when they are small.
Positions are numbered per request with the distributed numbering, so a request
that matches the whole table is not numbered by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.functions.status import is_completed, not_completed, open_sql
from taskgrid.operators.filters import SEARCHED_COLUMNS
from taskgrid.operators.ordering import with_position, worklist_order
from taskgrid.session import work_dir

# Values a request can fix, the most telling first: the first one set is the join key.
FIXED = ("assigned_to", "department", "status", "priority")

# Characters in a row by which searches and texts are joined. Taking them from all texts costs about as much as
# running this many patterns on them, so fewer searches simply meet every task.
GRAM = 4
MANY_SEARCHES = 100


def _choice(c: str) -> Column:
    """A choice filter value, null when off (null, '' or 'All')."""
    v = F.col(c)
    return F.when(v.isNull() | v.isin("", "All"), F.lit(None).cast("string")).otherwise(v)


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with choice filters nulled when off and the search lower-cased (null when off)."""
    search = F.when(F.col("search").isNull() | (F.col("search") == ""), F.lit(None).cast("string")).otherwise(
        F.lower(F.col("search"))
    )
    return requests.select(
        "request_id",
        "as_of",
        search.alias("r_search"),
        _choice("status").alias("r_status"),
        _choice("priority").alias("r_priority"),
        _choice("department").alias("r_department"),
        _choice("assigned_to").alias("r_assigned_to"),
        F.coalesce("due_today", F.lit(False)).alias("r_due_today"),
        F.coalesce("overdue", F.lit(False)).alias("r_overdue"),
        F.coalesce("due_this_week", F.lit(False)).alias("r_due_this_week"),
    )


def prepare_requests(requests: DataFrame) -> DataFrame:
    """The normalised requests with ``r_valid``: whether the engine that runs the search accepts its pattern."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.concat(F.lit("(?d)"), F.col("r_search")))
    return normalized_requests(requests).withColumn("r_valid", F.col("r_search").isNull() | compiled.isNotNull())


def _key(prefix: str, c: str) -> Column:
    return F.when(F.col(prefix + c).isNotNull(), F.concat(F.lit(c + "="), F.col(prefix + c)))


def needed_text(pattern: Column) -> Column:
    """GRAM characters in a row that every match of a pattern has, or null if none are certain.

    Patterns with alternatives, groups, classes or escapes are left alone. In
    others each run of plain characters is certain, up to one that may be
    left out or is counted.
    """
    plain = F.when(~pattern.rlike(r"[|()\[\]\\]"), F.regexp_replace(pattern, r"(?s).\{[^}]*\}", "."))
    runs = F.regexp_extract_all(plain, F.lit(r"([^.^$*+?{}]+)(?![*?{])"), F.lit(1))
    longest = F.array_max(F.transform(runs, lambda r: F.struct(F.length(r).alias("size"), r.alias("run"))))
    # Any place will do; a hash spreads searches that begin alike.
    start = F.pmod(F.xxhash64(longest["run"]), longest["size"] - GRAM + 1) + 1
    return F.when(longest["size"] >= GRAM, F.substring(longest["run"], start.cast("int"), F.lit(GRAM)))


def _grams(text: Column) -> Column:
    """Every GRAM characters in a row of a text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{GRAM}}}))"), F.lit(1)), F.array().cast("array<string>"))


def _filters_met() -> Column:
    """Whether a task meets every filter of a request but its search."""
    day, due = F.col("as_of"), F.col("due_date")
    cond = F.lit(True)
    for c in FIXED:
        cond = cond & (F.col(f"r_{c}").isNull() | (F.col(c) == F.col(f"r_{c}")))
    cond = cond & (~F.col("r_due_today") | (due == day))
    cond = cond & (~F.col("r_overdue") | ((due < day) & open_sql()))
    return cond & (~F.col("r_due_this_week") | (due.between(day, F.date_add(day, 7)) & open_sql()))


def request_candidates(tasks: DataFrame, prepared: DataFrame) -> DataFrame:
    """One row per valid request and task that meets its filters and may match its search."""
    kept = ["id", "assigned_to", "priority", "department", "status", "due_date"]
    asked = prepared.where("r_valid").withColumn("_text", F.when(F.coalesce(*[F.col(f"r_{c}") for c in FIXED]).isNull(), needed_text(F.col("r_search"))))
    by_text = asked.where("_text IS NOT NULL")
    many = by_text.limit(MANY_SEARCHES).count() == MANY_SEARCHES
    others = (asked.where("_text IS NULL") if many else asked).withColumn("_key", F.coalesce(*[_key("r_", c) for c in FIXED], F.lit("any")))
    keys = F.array_compact(F.array(F.lit("any"), *[_key("", c) for c in FIXED]))
    # Only keys that some request has are worth a row, and none of these rows carries a task's text.
    found = tasks.select(*kept, F.explode(keys).alias("_key")).join(others, "_key").where(_filters_met()).select("request_id", "r_search", *kept)
    if not many:
        return found
    grams = F.array_distinct(F.concat(*[_grams(F.lower(F.col(c))) for c in SEARCHED_COLUMNS]))
    texts = tasks.select(*kept, F.explode(grams).alias("_text")).join(by_text, "_text").where(_filters_met())
    return found.unionByName(texts.select("request_id", "r_search", *kept))


def request_matches(tasks: DataFrame, prepared: DataFrame) -> DataFrame:
    """One row per (request, matching task) with the task columns the lists need."""
    candidates = request_candidates(tasks, prepared)
    low = tasks.select("id", *[F.lower(F.col(c)).alias(f"_low_{c}") for c in SEARCHED_COLUMNS])
    hit = F.col("r_search").isNull()
    for c in SEARCHED_COLUMNS:
        hit = hit | F.coalesce(F.rlike(F.col(f"_low_{c}"), F.concat(F.lit("(?d)"), F.col("r_search"))), F.lit(False))
    return candidates.join(low, "id").where(hit).select(*[c for c in candidates.columns if c != "r_search"])


def batch_worklists(tasks: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, position, id): every request's matches numbered in worklist order.

    The matches are written to the shared folder first, as numbering reads
    them more than once.
    """
    spark, path = tasks.sparkSession, work_dir(tasks.sparkSession, "request_matches")
    matches = request_matches(tasks, prepare_requests(requests)).select("request_id", "id", "priority", "due_date")
    matches.write.parquet(path)
    pairs = spark.read.schema(matches.schema).parquet(path)
    numbered = with_position(pairs, worklist_order(), by=["request_id"])
    return numbered.select("request_id", "position", "id")


def worklist_request_counts(tasks: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: valid flag and Active / Completed tab counts (null when invalid)."""
    prepared = prepare_requests(requests)
    counts = request_matches(tasks, prepared).groupBy("request_id").agg(
        F.count_if(not_completed()).alias("_active"), F.count_if(is_completed()).alias("_done")
    )
    joined = prepared.select("request_id", F.col("r_valid").alias("valid")).join(counts, "request_id", "left")
    count = lambda c: F.when(F.col("valid"), F.coalesce(c, F.lit(0))).cast("long")
    return joined.select("request_id", "valid", count("_active").alias("active_tasks"), count("_done").alias("completed_tasks"))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests whose search is not a valid pattern, for reporting."""
    return prepare_requests(requests).where(~F.col("r_valid")).select("request_id", "as_of", "r_search")
