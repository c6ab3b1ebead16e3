-- The last report of each exposure, with a digest of the earlier ones.
SELECT night, tag,
       last(status ORDER BY turn) AS status,
       last(run_id ORDER BY turn) AS run_id,
       last(logged_at ORDER BY turn) AS logged_at,
       first(status ORDER BY turn) AS first_status,
       count(DISTINCT run_id) AS n_runs,
       bool_or(status = 'ok') AS ever_ok
FROM $ordered_reports
GROUP BY night, tag
