-- Where the archive and the logbook disagree.
WITH files AS $listed_files, entries AS $logbook_entries
SELECT 'ignored_file' AS finding, path AS name, 1::BIGINT AS n
FROM images ANTI JOIN files USING (path)
UNION ALL
SELECT 'unlogged_file', path, 1 FROM files ANTI JOIN entries USING (tag)
UNION ALL
SELECT 'shared_tag', tag, count(DISTINCT night) AS n FROM files GROUP BY tag HAVING n > 1
UNION ALL
SELECT 'conflicting_entry', tag, n_lines FROM entries WHERE conflict
UNION ALL
SELECT 'entry_without_data', tag, n_lines
FROM entries
WHERE target IS NOT NULL AND xpos IS NOT NULL AND ypos IS NOT NULL AND skip IS NOT TRUE
  AND tag NOT IN (SELECT tag FROM files UNION SELECT string_split(path, '/')[-1] FROM saved_spectra)
