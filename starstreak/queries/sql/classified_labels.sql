-- The path and status behind each label of each run.
SELECT run_id, label, left(label, length(label) - length(suffix)) AS path,
       CASE suffix WHEN '_ValueError_BAD' THEN 'value_error'
                   WHEN '_RemoteServiceError_BAD' THEN 'remote_error'
                   WHEN '_IndexError_BAD' THEN 'index_error'
                   ELSE 'ok' END AS status,
       logged_at
FROM (
    SELECT run_id, label, max(logged_at) AS logged_at,
           regexp_extract(label, '_(Value|RemoteService|Index)Error_BAD\z') AS suffix
    FROM run_labels
    WHERE label <> ''
    GROUP BY run_id, label
)
