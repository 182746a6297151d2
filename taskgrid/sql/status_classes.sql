-- Each task under the four meanings of active.
SELECT id,
       (status IS NOT NULL AND status NOT IN ('Completed', 'Cancelled')) AS open_sql,
       (status IS NULL OR status NOT IN ('Completed', 'Cancelled')) AS open_or_null,
       coalesce(status IN ('Not Started', 'In Progress', 'Pending'), false) AS open_listed,
       (status IS DISTINCT FROM 'Completed') AS not_completed
FROM tasks
