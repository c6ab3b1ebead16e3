-- One line per spectrum.
SELECT path, min(night) AS night, min(target) AS target, min(disperser) AS disperser,
       min(observed_at) AS observed_at, min(airmass) AS airmass,
       count(*) AS n_samples,
       count(*) - count(flux) AS n_missing,
       count(*) FILTER (flux < 0) AS n_negative,
       min(lambda_nm) AS lambda_min,
       max(lambda_nm) AS lambda_max,
       median(IF(flux_err > 0, flux / flux_err, NULL)) AS median_snr
FROM $distinct_samples
GROUP BY path
