-- The listed files that no observer has flagged.
SELECT path, target, xpos, ypos, skip FROM $files_with_entries WHERE skip IS NOT TRUE
