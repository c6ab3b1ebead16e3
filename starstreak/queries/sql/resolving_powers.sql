-- Median resolving power per disperser, by line and over all lines.
SELECT disperser, grouping(line) = 1 AS all_lines, line, count(*) AS n,
       median(centre_nm / fwhm_nm) AS resolving_power, median(fwhm_nm) AS median_fwhm_nm
FROM $line_moments JOIN $spectrum_summaries USING (path)
WHERE fwhm_nm IS NOT NULL AND disperser IS NOT NULL
GROUP BY GROUPING SETS ((disperser, line), (disperser))
