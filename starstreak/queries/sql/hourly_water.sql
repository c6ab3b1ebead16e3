-- The water band's zenith strength per night and hour.
WITH hours AS (
    SELECT night, date_trunc('hour', observed_at) AS hour_start, count(*) AS n,
           median(eq_width_nm / spectra.airmass) AS zenith_width_nm, avg(humidity) AS mean_humidity
    FROM $line_moments
    JOIN $spectrum_summaries AS spectra USING (path)
    LEFT JOIN $logbook_entries ON tag = string_split(path, '/')[-1]
    WHERE line = 'H2O' AND eq_width_nm IS NOT NULL
      AND observed_at IS NOT NULL AND spectra.airmass > 0
    GROUP BY night, hour_start
)
SELECT *, zenith_width_nm - lag(zenith_width_nm) OVER through_night AS change_nm
FROM hours
WINDOW through_night AS (PARTITION BY night ORDER BY hour_start)
