-- Local path, night and tag of every reported path.
SELECT DISTINCT path,
       regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?', '') AS local_path,
       nullif(string_split(local_path, '/')[-2], '') AS night,
       string_split(local_path, '/')[-1] AS tag
FROM $classified_labels
