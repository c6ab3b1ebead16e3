-- The bytes that each document's tokens stand for, and how many of its tokens are known.
SELECT document, unhex(string_agg(hex_bytes, '' ORDER BY position)) AS bytes, count(*) AS n_known
FROM document_tokens JOIN vocabulary USING (token)
GROUP BY document
