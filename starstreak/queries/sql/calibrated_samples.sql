-- Each sample with its star's interpolated reference flux.
WITH curves AS (
    SELECT target AS star, lambda_nm AS nm, avg(DISTINCT ref_flux) AS level
    FROM calibration
    WHERE isfinite(lambda_nm) AND isfinite(ref_flux)
    GROUP BY star, nm
)
SELECT path, d, night, target, disperser, airmass, lambda_nm, flux,
       IF(blue.nm = lambda_nm, blue.level,
          blue.level + (red.level - blue.level) * (lambda_nm - blue.nm) / (red.nm - blue.nm)
       ) AS ref_flux
FROM $distinct_samples
ASOF LEFT JOIN curves AS blue ON blue.star = target AND blue.nm <= lambda_nm
ASOF LEFT JOIN curves AS red ON red.star = target AND red.nm >= lambda_nm
