-- The core samples of each measurable line, with their width and depth below the continuum.
WITH points AS (
    SELECT path, lambda_nm, flux,
           (lead(lambda_nm) OVER along - lag(lambda_nm) OVER along) / 2 AS width
    FROM $distinct_samples
    WHERE lambda_nm IS NOT NULL AND flux IS NOT NULL
    WINDOW along AS (PARTITION BY path ORDER BY lambda_nm, d)
), near AS (
    SELECT points.*, line, points.lambda_nm - known.lambda_nm AS shift,
           abs(shift) <= half_width_nm AS in_core
    FROM points
    JOIN spectral_lines AS known
      ON abs(points.lambda_nm - known.lambda_nm) <= half_width_nm + side_width_nm
), continua AS (
    SELECT path, line,
           regr_intercept(flux, lambda_nm) AS intercept, regr_slope(flux, lambda_nm) AS slope
    FROM near
    WHERE NOT in_core
    GROUP BY path, line
    HAVING min(shift) < 0 AND max(shift) > 0
)
SELECT path, line, lambda_nm, width,
       IF(intercept + slope * lambda_nm > 0,
          1 - flux / (intercept + slope * lambda_nm), NULL) AS depth
FROM near JOIN continua USING (path, line)
WHERE in_core
QUALIFY count(*) OVER (PARTITION BY path, line) >= 3
