-- The exported samples of the star that has the most spectra.
WITH exported AS $exported_samples
SELECT *
FROM exported
WHERE target = (
    SELECT target
    FROM exported
    WHERE target IS NOT NULL
    GROUP BY target
    ORDER BY count(DISTINCT path) DESC, target
    LIMIT 1
)
