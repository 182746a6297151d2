-- Days from due date to the reporting day.
SELECT id, CAST(DATE '2025-03-17' - due_date AS BIGINT) AS days_late FROM tasks WHERE due_date IS NOT NULL
