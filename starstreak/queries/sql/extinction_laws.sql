-- The line of log transmission on airmass, per night and bin.
SELECT night, bin_nm, count(*) AS n,
       IF(count(DISTINCT airmass) > 1, regr_intercept(log_t, airmass), NULL) AS intercept,
       IF(count(DISTINCT airmass) > 1, -regr_slope(log_t, airmass), NULL) AS tau,
       exp(-tau) AS transmission,
       IF(tau IS NOT NULL AND count(DISTINCT log_t) > 1, corr(log_t, airmass) ^ 2, NULL) AS r2
FROM $transmission_samples
GROUP BY night, bin_nm
