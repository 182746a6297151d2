-- Every saved request's matching tasks, numbered in worklist order per request.
WITH r AS (
  SELECT request_id, as_of, CASE WHEN search IS NULL OR search = '' THEN NULL ELSE lower(search) END AS s,
         CASE WHEN status IN ('', 'All') THEN NULL ELSE status END AS f_status, CASE WHEN priority IN ('', 'All') THEN NULL ELSE priority END AS f_priority, CASE WHEN department IN ('', 'All') THEN NULL ELSE department END AS f_department, CASE WHEN assigned_to IN ('', 'All') THEN NULL ELSE assigned_to END AS f_assigned_to,
         due_today, overdue, due_this_week
  FROM worklist_requests),
rv AS (SELECT *, (s IS NULL OR TRY(regexp_matches('', s)) IS NOT NULL) AS valid FROM r),
m AS (
  SELECT rv.request_id, t.id, t.priority, t.due_date, t.status, CASE t.priority WHEN 'Urgent' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 ELSE 5 END AS rank
  FROM rv JOIN tasks t ON rv.valid
   AND (rv.f_status IS NULL OR t.status = rv.f_status)
   AND (rv.f_priority IS NULL OR t.priority = rv.f_priority)
   AND (rv.f_department IS NULL OR t.department = rv.f_department)
   AND (rv.f_assigned_to IS NULL OR t.assigned_to = rv.f_assigned_to)
   AND (NOT rv.due_today OR t.due_date = rv.as_of)
   AND (NOT rv.overdue OR (t.due_date < rv.as_of AND (t.status IS NOT NULL AND t.status NOT IN ('Completed', 'Cancelled'))))
   AND (NOT rv.due_this_week OR (t.due_date BETWEEN rv.as_of AND rv.as_of + 7 AND (t.status IS NOT NULL AND t.status NOT IN ('Completed', 'Cancelled'))))
   AND (rv.s IS NULL OR coalesce(TRY(regexp_matches(lower(t.title), rv.s)), false) OR coalesce(TRY(regexp_matches(lower(t.description), rv.s)), false) OR coalesce(TRY(regexp_matches(lower(t.assigned_to), rv.s)), false)))
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY rank, due_date NULLS LAST, id) AS position, id
FROM m
