-- Median flux ratios of dispersers used back to back on one star.
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY night, target ORDER BY observed_at, path) AS turn
    FROM $spectrum_summaries
    WHERE target IS NOT NULL AND disperser IS NOT NULL
      AND observed_at IS NOT NULL AND airmass IS NOT NULL
), lit AS (
    SELECT * FROM $resampled_spectra WHERE flux > 0
)
SELECT a.disperser AS disperser_a, b.disperser AS disperser_b, of_a.grid_nm,
       count(*) AS n_pairs, median(of_b.flux / of_a.flux) AS median_ratio
FROM ordered AS a
JOIN ordered AS b ON a.night = b.night AND a.target = b.target AND abs(a.turn - b.turn) = 1
JOIN lit AS of_a ON of_a.path = a.path
JOIN lit AS of_b ON of_b.path = b.path AND of_b.grid_nm = of_a.grid_nm
WHERE a.disperser < b.disperser
  AND abs(epoch_us(a.observed_at) - epoch_us(b.observed_at)) <= 7200e6
  AND greatest(a.airmass, b.airmass) <= 1.25 * least(a.airmass, b.airmass)
GROUP BY disperser_a, disperser_b, of_a.grid_nm
