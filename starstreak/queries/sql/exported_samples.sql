-- The samples as FITS files give them back, with one set of facts per exposure.
SELECT path, d,
       min(target) OVER spectrum AS target,
       min(disperser) OVER spectrum AS disperser,
       min(airmass) OVER spectrum AS airmass,
       lambda_nm, flux, flux_err
FROM $distinct_samples
WINDOW spectrum AS (PARTITION BY path)
