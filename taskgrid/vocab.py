"""Vocabularies, form defaults and table layouts of the task tracker.

The values below must match the tracker's forms exactly (case-sensitive,
no padding); everything that classifies a task compares against them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve departments offered by the task form, in form order.
DEPARTMENTS = (
    "Accounts",
    "HR",
    "Purchase",
    "Sales",
    "Supplier Follow-up",
    "Customer Follow-up",
    "VAT / Tax",
    "Cheque / Payment",
    "Insurance",
    "License / Renewal",
    "Management Approval",
    "General Office Work",
)

# Priorities, lowest first, and their worklist sort rank (anything else ranks 5).
PRIORITIES = ("Low", "Medium", "High", "Urgent")
PRIORITY_RANK = {"Urgent": 1, "High": 2, "Medium": 3, "Low": 4}
UNRANKED_PRIORITY = 5

# Statuses in form order.
STATUSES = ("Not Started", "In Progress", "Pending", "Completed", "Cancelled")
CLOSED_STATUSES = ("Completed", "Cancelled")
LISTED_OPEN_STATUSES = ("Not Started", "In Progress", "Pending")
COMPLETED = "Completed"

# Form defaults used when a field is unset.
DEFAULT_DEPARTMENT = "Accounts"
DEFAULT_PRIORITY = "Medium"
DEFAULT_STATUS = "Not Started"

# The department whose open tasks form the approval queue.
APPROVAL_DEPARTMENT = "Management Approval"

# Display placeholder for a missing value on a card (U+2014 EM DASH).
PLACEHOLDER = "—"

# Change-log operations.
OP_INSERT, OP_UPDATE, OP_COMPLETE, OP_DELETE = "insert", "update", "complete", "delete"

# The ten fields a form can edit, in table order.
EDITABLE_FIELDS = (
    "title",
    "description",
    "department",
    "assigned_to",
    "priority",
    "start_date",
    "due_date",
    "follow_up_date",
    "status",
    "remarks",
)

TEXT_FIELDS = ("title", "description", "department", "assigned_to", "priority", "status", "remarks")
DATE_FIELDS = ("start_date", "due_date", "follow_up_date")
TIMESTAMP_FIELDS = ("created_at", "updated_at")

TASK_COLUMNS = ("id",) + EDITABLE_FIELDS + TIMESTAMP_FIELDS


def _field(name: str) -> T.StructField:
    if name == "id":
        return T.StructField(name, T.LongType(), True)
    if name in DATE_FIELDS:
        return T.StructField(name, T.DateType(), True)
    if name in TIMESTAMP_FIELDS:
        return T.StructField(name, T.TimestampType(), True)
    return T.StructField(name, T.StringType(), True)


TASK_SCHEMA = T.StructType([_field(c) for c in TASK_COLUMNS])

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("id", T.LongType(), True),
    ]
    + [_field(c) for c in EDITABLE_FIELDS]
    + [T.StructField("received_at", T.TimestampType(), True)]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
    ]
    + [_field(c) for c in ("title", "description", "department", "assigned_to", "priority")]
    + [_field(c) for c in DATE_FIELDS]
    + [_field(c) for c in ("status", "remarks")]
)

# The raw JSON export keeps every column but id as text.
RECORD_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in TASK_COLUMNS[1:]]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("as_of", T.DateType(), True),
        T.StructField("search", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("priority", T.StringType(), True),
        T.StructField("department", T.StringType(), True),
        T.StructField("assigned_to", T.StringType(), True),
        T.StructField("due_today", T.BooleanType(), True),
        T.StructField("overdue", T.BooleanType(), True),
        T.StructField("due_this_week", T.BooleanType(), True),
    ]
)
