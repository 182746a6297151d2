"""Twelve hand-made task rows (all invented) whose answers are worked out by hand."""

import datetime as dt

from taskgrid.vocab import TASK_SCHEMA

AS_OF = dt.date(2024, 1, 15)
NOW = dt.datetime(2024, 1, 15, 12, 0, 0)
CREATED = dt.datetime(2023, 12, 1, 9, 0, 0)

_ROWS = [
    (1, "Pay invoice", "Wire today", "Accounts", "Ana", "Urgent", "2024-01-10", None, "In Progress"),
    (2, "Renew license (annual)", None, "License / Renewal", "Ben", "High", "2024-01-15", "2024-01-15", "Not Started"),
    (3, "VAT 5.0", "", "VAT / Tax", "ana", "Medium", "2024-01-22", None, "Pending"),
    (4, "VAT 500", None, "VAT / Tax", " Ana ", "Low", "2024-01-23", None, "Pending"),
    (5, "Close books", "Last INVOICE run", "Accounts", "Ben", "High", "2024-01-15", "2024-01-15", "Completed"),
    (6, "Old order", None, "Purchase", "", "Urgent", "2024-01-01", None, "Cancelled"),
    (7, "No status", None, "HR", None, "High", "2024-01-14", None, None),
    (8, "Odd status", None, "Management Approval", "\t", "Critical", "2024-01-05", None, "On Hold"),
    (9, "Approve budget", None, "Management Approval", "All", None, None, "2024-01-15", "Pending"),
    (10, "No department", None, None, "Zoë", "Urgent", None, None, "Not Started"),
    (11, "Tie", None, "Accounts", "Invoice desk", "Urgent", "2024-01-10", "2024-01-14", "In Progress"),
    (12, "Blank department", None, "", "Ben", "Low", "2023-12-31", None, "Not Started"),
]


def _date(text):
    return dt.date.fromisoformat(text) if text else None


def edge_rows():
    out = []
    for tid, title, desc, dept, who, pri, due, fup, status in _ROWS:
        start = None if tid == 9 else dt.date(2023, 12, 1)
        remarks = "invoice is mentioned here and nowhere else in the row" if tid == 10 else None
        out.append((tid, title, desc, dept, who, pri, start, _date(due), _date(fup), status, remarks, CREATED, CREATED))
    return out


def edge_tasks(spark):
    return spark.createDataFrame(edge_rows(), TASK_SCHEMA)
