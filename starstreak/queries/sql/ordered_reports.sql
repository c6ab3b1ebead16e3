-- The reports of each exposure, numbered from first to last.
SELECT night, tag, status, run_id, logged_at,
       row_number() OVER (PARTITION BY night, tag
                          ORDER BY logged_at NULLS FIRST, run_id, label) AS turn
FROM $classified_labels JOIN $reported_paths USING (path)
WHERE night IS NOT NULL
