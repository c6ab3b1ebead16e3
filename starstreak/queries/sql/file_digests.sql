-- Size and digest of every listed file.
SELECT path, night, tag, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM $listed_files JOIN images USING (path)
