-- Strength, centre and width of each line in each spectrum.
WITH cores AS $line_cores, centres AS (
    SELECT path, line, count(*)::INTEGER AS n_core,
           IF(count(depth) = count(*), sum(depth * width), NULL) AS eq_width_nm,
           sum(depth * width * lambda_nm) / nullif(eq_width_nm, 0) AS centre_nm
    FROM cores
    GROUP BY path, line
), spreads AS (
    SELECT centres.*,
           sum(depth * width * (lambda_nm - centre_nm) ^ 2) / nullif(eq_width_nm, 0) AS variance
    FROM centres JOIN cores USING (path, line)
    GROUP BY path, line, n_core, eq_width_nm, centre_nm
)
SELECT * EXCLUDE (variance), IF(variance > 0, 2.3548 * sqrt(variance), NULL) AS fwhm_nm FROM spreads
