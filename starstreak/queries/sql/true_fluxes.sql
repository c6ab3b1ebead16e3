-- Each sample with atmosphere and instrument removed.
WITH corrections AS (
    SELECT samples.*, exp(tau * airmass) / nullif(throughput, 0) AS factor
    FROM (
        SELECT *, (20 * floor(lambda_nm / 20))::INTEGER AS bin_nm FROM $distinct_samples
    ) AS samples
    LEFT JOIN $extinction_laws USING (night, bin_nm)
    LEFT JOIN $disperser_throughputs USING (disperser, bin_nm)
)
SELECT path, d, target, bin_nm,
       IF(factor BETWEEN 0.001 AND 1000, flux * factor, NULL) AS true_flux,
       IF(factor BETWEEN 0.001 AND 1000, flux_err * factor, NULL) AS true_err
FROM corrections
