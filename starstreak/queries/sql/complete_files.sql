-- The listed files with a target and a position.
SELECT path, target, xpos, ypos, skip
FROM $files_with_entries
WHERE target IS NOT NULL AND xpos IS NOT NULL AND ypos IS NOT NULL
