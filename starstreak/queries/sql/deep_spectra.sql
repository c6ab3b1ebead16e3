-- The inverse-variance mean and the median of each star's calibrated fluxes.
SELECT target, bin_nm, count(*) AS n, count(DISTINCT path) AS n_spectra,
       sum(true_flux / true_err ^ 2) / sum(1 / true_err ^ 2) AS flux,
       1 / sqrt(sum(1 / true_err ^ 2)) AS flux_err,
       median(true_flux) AS median_flux
FROM $true_fluxes
WHERE target IS NOT NULL AND true_flux IS NOT NULL AND true_err > 0
GROUP BY target, bin_nm
