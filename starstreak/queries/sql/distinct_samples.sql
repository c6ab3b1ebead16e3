-- Each saved sample once, with missing numbers as null.
SELECT DISTINCT * REPLACE (
    IF(isfinite(airmass), airmass, NULL) AS airmass,
    IF(isfinite(cx), cx, NULL) AS cx,
    IF(isfinite(lambda_nm), lambda_nm, NULL) AS lambda_nm,
    IF(isfinite(flux), flux, NULL) AS flux,
    IF(isfinite(flux_err), flux_err, NULL) AS flux_err
)
FROM saved_spectra
