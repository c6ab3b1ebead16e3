-- The listed files whose bytes occur more than once, with the earliest copy of each.
SELECT path,
       first_value(path) OVER (PARTITION BY content ORDER BY modified_at, path) AS keeper,
       path = keeper AS is_keeper,
       count(*) OVER (PARTITION BY content) AS n_copies,
       length
FROM images
WHERE path IN (SELECT path FROM $listed_files)
QUALIFY n_copies > 1
