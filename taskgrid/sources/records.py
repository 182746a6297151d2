"""Typing the raw JSON export of the task table.

Every column but id arrives as text. A row is valid when its title is present,
every non-null date is a real ``YYYY-MM-DD`` date and every non-null
timestamp is ISO 8601 with a ``±HH:MM`` offset. Invalid rows are quarantined
with the first failing reason; valid rows are typed (timestamps to the UTC
instant), exact repeats collapse, and for each id the row with the latest
``updated_at`` is kept (a null ``updated_at`` counts as oldest).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.vocab import DATE_FIELDS, RECORD_SCHEMA, TASK_COLUMNS, TIMESTAMP_FIELDS

DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{2}:[0-9]{2}\z"


def read_task_records(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """The raw export with its declared all-text schema (JSON lines or Parquet)."""
    return spark.read.schema(RECORD_SCHEMA).format(fmt).load(path)


def parse_task_records(df: DataFrame, column: str) -> DataFrame:
    """Export records held as JSON text in ``column`` (for example from a message
    stream), parsed with the declared all-text schema; unparsable text gives a
    row of nulls, which then fails the title check."""
    parsed = F.from_json(F.col(column), RECORD_SCHEMA, {"mode": "PERMISSIVE"})
    return df.select(parsed.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in TASK_COLUMNS])


def parse_date(c: str) -> Column:
    """The date, or null when the text is not a real YYYY-MM-DD date."""
    text = F.col(c)
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def parse_timestamp(c: str) -> Column:
    """The UTC instant to the microsecond, or null when the text is not ISO 8601 with an offset."""
    text = F.col(c)
    return F.when(text.rlike(TIMESTAMP_TEXT), F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1").try_cast("timestamp"))


def reject_reason() -> Column:
    """First failing check: null_title, bad_date, bad_timestamp; null when valid."""
    bad_date = F.lit(False)
    for c in DATE_FIELDS:
        bad_date = bad_date | (F.col(c).isNotNull() & parse_date(c).isNull())
    bad_ts = F.lit(False)
    for c in TIMESTAMP_FIELDS:
        bad_ts = bad_ts | (F.col(c).isNotNull() & parse_timestamp(c).isNull())
    return (
        F.when(F.col("title").isNull(), F.lit("null_title"))
        .when(bad_date, F.lit("bad_date"))
        .when(bad_ts, F.lit("bad_timestamp"))
    )


def classify_records(records: DataFrame) -> DataFrame:
    """The raw rows with a ``reason`` column (null for valid rows)."""
    return records.withColumn("reason", reject_reason())


def record_rejects(records: DataFrame) -> DataFrame:
    """Quarantine summary: (id, reason, rows) over invalid raw rows, repeats included."""
    return (
        classify_records(records)
        .where(F.col("reason").isNotNull())
        .groupBy("id", "reason")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def typed_records(records: DataFrame) -> DataFrame:
    """Valid rows typed to the task schema (repeats and old versions still present)."""
    valid = classify_records(records).where(F.col("reason").isNull())
    cols = []
    for c in TASK_COLUMNS:
        if c in DATE_FIELDS:
            cols.append(parse_date(c).alias(c))
        elif c in TIMESTAMP_FIELDS:
            cols.append(parse_timestamp(c).alias(c))
        else:
            cols.append(F.col(c))
    return valid.select(*cols)


def latest_per_id(typed: DataFrame) -> DataFrame:
    """One row per id: the latest updated_at wins, null oldest.

    A partial aggregation (max_by over a struct of the whole row), so repeated
    rows and a hot id are reduced on the map side. Rows of one id that tie on
    updated_at are broken by the other columns in table order (null lowest),
    which makes the pick repeatable.
    """
    others = [c for c in TASK_COLUMNS[1:] if c != "updated_at"]
    rank = F.struct(
        F.coalesce(F.unix_micros("updated_at"), F.lit(-(2**63))).alias("t"),
        F.struct(*[F.col(c) for c in others]).alias("row"),
    )
    best = typed.groupBy("id").agg(F.max_by(F.struct(*[F.col(c) for c in TASK_COLUMNS[1:]]), rank).alias("_r"))
    return best.select("id", *[F.col(f"_r.{c}").alias(c) for c in TASK_COLUMNS[1:]])


def ingest_records(records: DataFrame) -> DataFrame:
    """The typed task snapshot of the export: one valid, latest row per id."""
    return latest_per_id(typed_records(records))
