-- The median offset of the oxygen band, per night and disperser.
SELECT night, disperser, count(*) AS n,
       median(centre_nm - lambda_nm) AS offset_nm, mad(centre_nm - lambda_nm) AS scatter_nm
FROM $line_moments JOIN spectral_lines USING (line) JOIN $spectrum_summaries USING (path)
WHERE line = 'O2_A' AND eq_width_nm > 0 AND disperser IS NOT NULL
GROUP BY night, disperser
