-- What each night's saved spectra hold.
SELECT night, count(DISTINCT path) AS n_spectra, count(*) AS n_samples,
       count(flux) AS n_flux, sum(flux) AS flux_sum
FROM $distinct_samples
GROUP BY night
