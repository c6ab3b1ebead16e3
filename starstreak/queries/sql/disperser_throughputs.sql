-- Measured over reference flux at airmass 0, per disperser and bin.
SELECT disperser, (20 * floor(lambda_nm / 20))::INTEGER AS bin_nm,
       count(*) AS n, count(DISTINCT path) AS n_spectra,
       IF(count(DISTINCT airmass) > 1,
          exp(regr_intercept(ln(flux / ref_flux), airmass)), NULL) AS throughput
FROM $calibrated_samples
WHERE disperser IS NOT NULL AND airmass IS NOT NULL AND flux > 0 AND ref_flux > 0
GROUP BY disperser, bin_nm
