-- The export typed, valid rows only, latest version per id.
WITH typed AS (
  SELECT DISTINCT id, title, description, department, assigned_to, priority,
         CAST(start_date AS DATE) AS start_date, CAST(due_date AS DATE) AS due_date,
         CAST(follow_up_date AS DATE) AS follow_up_date, status, remarks,
         CAST(created_at AS TIMESTAMPTZ) AS created_at, CAST(updated_at AS TIMESTAMPTZ) AS updated_at
  FROM task_records WHERE (CASE WHEN title IS NULL THEN 'null_title'
            WHEN NOT ((start_date IS NULL OR (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(start_date AS DATE) IS NOT NULL)) AND (due_date IS NULL OR (regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(due_date AS DATE) IS NOT NULL)) AND (follow_up_date IS NULL OR (regexp_full_match(follow_up_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(follow_up_date AS DATE) IS NOT NULL))) THEN 'bad_date'
            WHEN NOT ((created_at IS NULL OR (regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{2}:[0-9]{2}') AND TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL)) AND (updated_at IS NULL OR (regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{2}:[0-9]{2}') AND TRY_CAST(updated_at AS TIMESTAMPTZ) IS NOT NULL))) THEN 'bad_timestamp' END) IS NULL),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, department DESC NULLS LAST, assigned_to DESC NULLS LAST, priority DESC NULLS LAST, start_date DESC NULLS LAST, due_date DESC NULLS LAST, follow_up_date DESC NULLS LAST, status DESC NULLS LAST, remarks DESC NULLS LAST, created_at DESC NULLS LAST) AS rn FROM typed)
  WHERE rn = 1)
SELECT id, title, description, department, assigned_to, priority, start_date, due_date, follow_up_date, status, remarks, created_at, updated_at FROM latest
