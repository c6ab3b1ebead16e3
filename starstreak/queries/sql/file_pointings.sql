-- Every listed file's pointing, whole or not at all.
SELECT path, target, xpos, ypos FROM $listed_files LEFT JOIN $complete_files USING (path)
