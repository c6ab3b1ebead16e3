-- The three complete spectra with the best signal-to-noise, per star and disperser.
SELECT target, disperser,
       (row_number() OVER (rivals ORDER BY median_snr DESC, path))::INTEGER AS place,
       path, night, median_snr,
       count(*) OVER rivals AS n_candidates
FROM $spectrum_summaries
WHERE target IS NOT NULL AND disperser IS NOT NULL AND median_snr IS NOT NULL AND n_missing = 0
WINDOW rivals AS (PARTITION BY target, disperser)
QUALIFY place <= 3
