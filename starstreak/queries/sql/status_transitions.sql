-- How often one status follows another for the same exposure.
WITH reports AS $ordered_reports
SELECT earlier.status AS from_status, later.status AS to_status,
       count(*) AS n,
       count(DISTINCT (earlier.night, earlier.tag)) AS n_exposures,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.status) AS share
FROM reports AS earlier
JOIN reports AS later
  ON later.night = earlier.night AND later.tag = earlier.tag AND later.turn = earlier.turn + 1
GROUP BY earlier.status, later.status
