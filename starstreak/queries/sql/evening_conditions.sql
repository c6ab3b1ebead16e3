-- Weather and flags per observing date.
SELECT CAST(obs_time - INTERVAL 12 HOURS AS DATE) AS evening,
       count(*) AS n_entries,
       count(*) FILTER (skip) AS n_flagged,
       count(DISTINCT upper(target)) AS n_targets,
       median(seeing) AS median_seeing,
       avg(humidity) AS mean_humidity,
       avg(pressure) AS mean_pressure,
       max(wind) AS max_wind,
       min(airmass) AS min_airmass,
       max(airmass) AS max_airmass
FROM $logbook_entries
WHERE obs_time IS NOT NULL
GROUP BY evening
