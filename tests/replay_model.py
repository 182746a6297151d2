"""A one-change-at-a-time model of the click-log replay, used as the test oracle."""

from __future__ import annotations

EDITABLE = ("title", "description", "department", "assigned_to", "priority", "start_date", "due_date",
            "follow_up_date", "status", "remarks")


def replay(tasks: list[dict], changes: list[dict]) -> tuple[dict[int, dict], dict[int, bool]]:
    """Apply changes in seq order; returns (final table by id, effective flag by seq)."""
    state = {t["id"]: dict(t) for t in tasks}
    seen: dict[int, dict] = {}
    for c in changes:
        seen.setdefault(c["seq"], c)
    effective: dict[int, bool] = {}
    for seq in sorted(seen):
        c = seen[seq]
        tid, op = c["id"], c["op"]
        present = tid in state
        took = False
        if op == "insert" and not present:
            row = {"id": tid, **{f: c[f] for f in EDITABLE}}
            row["created_at"] = row["updated_at"] = c["changed_at"]
            state[tid] = row
            took = True
        elif op == "update" and present:
            state[tid].update({f: c[f] for f in EDITABLE})
            state[tid]["updated_at"] = c["changed_at"]
            took = True
        elif op == "complete" and present:
            state[tid]["status"] = "Completed"
            state[tid]["updated_at"] = c["changed_at"]
            took = True
        elif op == "delete" and present:
            del state[tid]
            took = True
        effective[seq] = took
    return state, effective
