-- Each exposure's median brightness relative to its night's extinction law.
WITH exposures AS (
    SELECT path, count(*) AS n, exp(median(log_t - (intercept - tau * airmass))) AS grey
    FROM $transmission_samples JOIN $extinction_laws USING (night, bin_nm)
    WHERE tau IS NOT NULL
    GROUP BY path
)
SELECT path, night, observed_at, n, grey, grey < 0.8 AS cloudy
FROM exposures JOIN $spectrum_summaries USING (path)
WHERE n >= 10
