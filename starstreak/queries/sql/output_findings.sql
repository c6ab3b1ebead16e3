-- The exposures whose saved samples don't match their current outcome.
WITH saved AS (
    SELECT night, string_split(path, '/')[-1] AS tag, count(DISTINCT d) AS n_saved
    FROM saved_spectra
    GROUP BY night, tag
)
SELECT night, tag,
       CASE WHEN status = 'ok' AND n_saved IS NULL THEN 'lost'
            WHEN status = 'ok' AND n_saved < 56 THEN 'partial'
            WHEN status <> 'ok' AND n_saved > 0 THEN 'stale'
            WHEN status IS NULL THEN 'unreported' END AS finding,
       status,
       coalesce(n_saved, 0) AS n_samples
FROM $current_outcomes FULL JOIN saved USING (night, tag)
WHERE finding IS NOT NULL
