-- Every listed file with its logbook entry, if it has one.
SELECT path, night, tag, entries.* EXCLUDE (tag)
FROM $listed_files AS files LEFT JOIN $logbook_entries AS entries USING (tag)
