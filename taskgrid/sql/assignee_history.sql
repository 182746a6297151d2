-- Per day of the click log and non-blank assignee: open, completed and overdue tasks at day end.
WITH days AS (SELECT CAST(DATE '2025-03-01' + CAST(i AS INTEGER) AS DATE) AS day FROM range(16) r(i)),
ch AS (SELECT DISTINCT d.day, c.* FROM days d JOIN task_changes c ON timezone('UTC', c.changed_at) < CAST(d.day + 1 AS TIMESTAMP)),
st AS (
  SELECT ch.*, coalesce(
           last_value(CASE op WHEN 'insert' THEN true WHEN 'delete' THEN false END IGNORE NULLS)
             OVER (PARTITION BY day, id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           EXISTS (SELECT 1 FROM (SELECT d.day, t.* FROM days d CROSS JOIN tasks t) t0 WHERE t0.id = ch.id AND t0.day = ch.day)) AS exists_before
  FROM ch),
eff AS (
  SELECT *, coalesce(CASE WHEN op = 'insert' THEN NOT exists_before
                          WHEN op IN ('update', 'complete', 'delete') THEN exists_before ELSE false END, false) AS effective
  FROM st),
e AS (SELECT * FROM eff WHERE effective),
setter AS (SELECT day, id, arg_max(op, seq) AS op, max(seq) AS seq FROM e WHERE op IN ('insert', 'delete') GROUP BY day, id),
live AS (
  SELECT t.day, t.id, NULL::BIGINT AS base_seq, t.title, t.description, t.department, t.assigned_to, t.priority, t.start_date, t.due_date, t.follow_up_date, t.status, t.remarks, t.created_at, t.updated_at
  FROM (SELECT d.day, t.* FROM days d CROSS JOIN tasks t) t WHERE NOT EXISTS (SELECT 1 FROM setter s WHERE s.id = t.id AND s.day = t.day)
  UNION ALL
  SELECT e.day, e.id, e.seq, e.title, e.description, e.department, e.assigned_to, e.priority, e.start_date, e.due_date, e.follow_up_date, e.status, e.remarks, e.changed_at, e.changed_at
  FROM e JOIN setter s ON e.id = s.id AND e.seq = s.seq AND e.day = s.day WHERE s.op = 'insert'),
upd AS (
  SELECT l.day, l.id, arg_max(struct_pack(title := e.title, description := e.description, department := e.department, assigned_to := e.assigned_to, priority := e.priority, start_date := e.start_date, due_date := e.due_date, follow_up_date := e.follow_up_date, status := e.status, remarks := e.remarks), e.seq) AS u, max(e.seq) AS seq
  FROM live l JOIN e ON e.id = l.id AND e.day = l.day AND e.op = 'update' AND (l.base_seq IS NULL OR e.seq > l.base_seq)
  GROUP BY l.day, l.id),
cmp AS (
  SELECT l.day, l.id, max(e.seq) AS seq FROM live l JOIN e ON e.id = l.id AND e.day = l.day AND e.op = 'complete'
  AND (l.base_seq IS NULL OR e.seq > l.base_seq) GROUP BY l.day, l.id),
lastc AS (SELECT day, id, arg_max(changed_at, seq) AS at FROM e GROUP BY day, id),
final AS (
  SELECT l.day, l.id,
         CASE WHEN upd.id IS NULL THEN l.title ELSE upd.u.title END AS title, CASE WHEN upd.id IS NULL THEN l.description ELSE upd.u.description END AS description, CASE WHEN upd.id IS NULL THEN l.department ELSE upd.u.department END AS department, CASE WHEN upd.id IS NULL THEN l.assigned_to ELSE upd.u.assigned_to END AS assigned_to, CASE WHEN upd.id IS NULL THEN l.priority ELSE upd.u.priority END AS priority, CASE WHEN upd.id IS NULL THEN l.start_date ELSE upd.u.start_date END AS start_date, CASE WHEN upd.id IS NULL THEN l.due_date ELSE upd.u.due_date END AS due_date, CASE WHEN upd.id IS NULL THEN l.follow_up_date ELSE upd.u.follow_up_date END AS follow_up_date, CASE WHEN upd.id IS NULL THEN l.remarks ELSE upd.u.remarks END AS remarks,
         CASE WHEN cmp.seq IS NOT NULL AND cmp.seq > greatest(coalesce(upd.seq, -1), coalesce(l.base_seq, -1)) THEN 'Completed'
              WHEN upd.id IS NULL THEN l.status ELSE upd.u.status END AS status,
         l.created_at, coalesce(lastc.at, l.updated_at) AS updated_at
  FROM live l LEFT JOIN upd ON upd.id = l.id AND upd.day = l.day LEFT JOIN cmp ON cmp.id = l.id AND cmp.day = l.day
  LEFT JOIN lastc ON lastc.id = l.id AND lastc.day = l.day)
SELECT f.day, f.assigned_to,
       count(*) FILTER (WHERE (f.status IS NULL OR f.status NOT IN ('Completed', 'Cancelled'))) AS open_tasks,
       count(*) FILTER (WHERE f.status = 'Completed') AS completed,
       count(*) FILTER (WHERE (f.status IS NULL OR f.status NOT IN ('Completed', 'Cancelled')) AND f.due_date < f.day) AS overdue
FROM final f
WHERE NOT (f.assigned_to IS NULL OR regexp_replace(f.assigned_to, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '')
GROUP BY f.day, f.assigned_to
