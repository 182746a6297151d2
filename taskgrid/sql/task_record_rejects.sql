-- Quarantine of the export ingest: (id, reason, rows).
SELECT id, reason, count(*) AS rows FROM (SELECT id, CASE WHEN title IS NULL THEN 'null_title'
            WHEN NOT ((start_date IS NULL OR (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(start_date AS DATE) IS NOT NULL)) AND (due_date IS NULL OR (regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(due_date AS DATE) IS NOT NULL)) AND (follow_up_date IS NULL OR (regexp_full_match(follow_up_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(follow_up_date AS DATE) IS NOT NULL))) THEN 'bad_date'
            WHEN NOT ((created_at IS NULL OR (regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{2}:[0-9]{2}') AND TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL)) AND (updated_at IS NULL OR (regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{2}:[0-9]{2}') AND TRY_CAST(updated_at AS TIMESTAMPTZ) IS NOT NULL))) THEN 'bad_timestamp' END AS reason FROM task_records)
WHERE reason IS NOT NULL GROUP BY id, reason
