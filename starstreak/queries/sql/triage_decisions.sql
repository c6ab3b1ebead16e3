-- Whether each listed file is attempted, and why not.
SELECT path, night, tag,
       CASE WHEN line_no IS NULL THEN 'not_in_logbook'
            WHEN skip THEN 'flagged'
            WHEN NOT complete THEN 'incomplete'
            ELSE 'attempted' END AS status,
       IF(complete, target, NULL) AS target,
       IF(complete, xpos, NULL) AS xpos,
       IF(complete, ypos, NULL) AS ypos,
       line_no
FROM (
    SELECT *, target IS NOT NULL AND xpos IS NOT NULL AND ypos IS NOT NULL AS complete
    FROM $files_with_entries
)
