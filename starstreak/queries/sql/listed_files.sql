-- The visible, non-empty <night>/<name>.fits files of the archive.
SELECT path, segments[1] AS night, segments[2] AS tag, length
FROM (SELECT path, length, string_split(path, '/') AS segments FROM images)
WHERE len(segments) = 2
  AND left(segments[1], 1) NOT IN ('', '.', '_')
  AND left(segments[2], 1) NOT IN ('', '.', '_')
  AND ends_with(segments[2], '.fits')
  AND length > 0
