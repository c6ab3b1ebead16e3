-- Each attempted file's catalogue star, matched by name in any case.
SELECT path, files.target AS logged_target, stars.target IS NOT NULL AS found,
       stars.target, ra_deg, dec_deg
FROM $triage_decisions AS files
LEFT JOIN targets AS stars ON upper(trim(files.target, ' ')) = upper(trim(stars.target, ' '))
WHERE status = 'attempted'
QUALIFY row_number() OVER (PARTITION BY path ORDER BY stars.target) = 1
