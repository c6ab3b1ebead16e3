-- Good files and errors of every run.
SELECT run_id,
       count(*) AS attempted,
       count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'index_error') AS index_errors,
       count(*) FILTER (status = 'value_error') AS value_errors,
       count(*) FILTER (status = 'remote_error') AS remote_errors,
       ok / attempted AS ok_ratio,
       min(logged_at) AS first_at,
       max(logged_at) AS last_at
FROM $classified_labels
GROUP BY run_id
