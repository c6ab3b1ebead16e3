-- Pointing, size and digest of every file that passes triage.
SELECT path, target, xpos, ypos, n_bytes, sha256
FROM $triage_decisions JOIN $file_digests USING (path)
WHERE status = 'attempted'
