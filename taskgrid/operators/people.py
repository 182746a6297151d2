"""One spelling per person.

Assignees are free text, so ' Ana Bel' and 'ana bel' split one person's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.functions.text import strip_text

# A person with more than one task in so many is looked up from a broadcast table, which so has fewer rows than this.
BUSY_ONE_IN = 1000


def person_key(name: Column | str) -> Column:
    """What names of the same person share: the stripped text in lower case; null for null and blank names."""
    return F.nullif(F.lower(strip_text(name)), F.lit(""))


def usual_spellings(tasks: DataFrame) -> DataFrame:
    """(person, assignee, tasks): the stripped spelling that most of a person's tasks carry, on ties the first in code-point order."""
    name = strip_text("assigned_to")
    spelled = tasks.select(person_key("assigned_to").alias("person"), name.alias("assignee")).where("person IS NOT NULL")
    counted = spelled.groupBy("person", "assignee").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("person").agg(F.min_by("assignee", F.struct(-F.col("n"), "assignee")).alias("assignee"), F.sum("n").alias("tasks"))


def unify_assignees(tasks: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Every task (columns ``keep``) with ``assignee``: one spelling per person, null when nobody is assigned.

    Names are the same person if they are equal after stripping white space at
    both ends and lower-casing. Running this on its own result changes nothing.

    Tasks of very busy people get their spelling from a broadcast table of
    fewer than BUSY_ONE_IN rows, so a name that many tasks share is never
    gathered in one place; only the others are shuffled by name.
    """
    spellings = usual_spellings(tasks)
    total = tasks.agg(F.count(F.lit(1))).first()[0]
    busy = spellings.where(F.col("tasks") * BUSY_ONE_IN > total).select("person", F.col("assignee").alias("_busy"))
    named = tasks.select(*keep, person_key("assigned_to").alias("person")).join(F.broadcast(busy), "person", "left")
    known = F.col("_busy").isNotNull() | F.col("person").isNull()
    others = named.where(~known).drop("_busy").join(spellings.select("person", "assignee"), "person")
    return named.where(known).select(*keep, F.col("_busy").alias("assignee")).unionByName(others.select(*keep, "assignee"))
