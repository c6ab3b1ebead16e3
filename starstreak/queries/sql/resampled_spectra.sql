-- Each spectrum interpolated to 400, 410, ... 1000 nm.
WITH points AS (
    SELECT path, lambda_nm, avg(flux) AS flux
    FROM $distinct_samples
    WHERE lambda_nm IS NOT NULL AND flux IS NOT NULL
    GROUP BY path, lambda_nm
), nodes AS (
    SELECT path, unnest(range(400, 1001, 10))::INTEGER AS grid_nm
    FROM (SELECT DISTINCT path FROM points)
)
SELECT nodes.path, grid_nm,
       IF(blue.lambda_nm = grid_nm, blue.flux,
          blue.flux + (red.flux - blue.flux)
              * (grid_nm - blue.lambda_nm) / (red.lambda_nm - blue.lambda_nm)
       ) AS flux
FROM nodes
ASOF JOIN points AS blue ON blue.path = nodes.path AND blue.lambda_nm <= grid_nm
ASOF JOIN points AS red ON red.path = nodes.path AND red.lambda_nm >= grid_nm
