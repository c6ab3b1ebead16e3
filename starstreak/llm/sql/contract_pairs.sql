-- Byte-pair encoding of many words at once.
--
-- `word_bytes` has a row per byte: its word, its position, its token and the token after it.
-- `merges` gives the token that two adjacent tokens form; a lower one is formed sooner.
-- Each step contracts the leftmost pair of least rank in every word that still has a pair.
WITH RECURSIVE state AS (
    SELECT word, position, token, next_token, false AS settled
    FROM word_bytes
    UNION ALL
    SELECT
        word,
        CASE WHEN position > place THEN position - 1 ELSE position END,
        CASE WHEN position = place + 1 THEN merged ELSE token END,
        CASE WHEN position = place - 1 THEN merged ELSE next_token END,
        place IS NULL
    FROM state
    LEFT JOIN (
        SELECT word, (choice >> 32)::INTEGER AS merged, (choice & 4294967295)::INTEGER AS place
        FROM (
            SELECT word, min((merged::BIGINT << 32) + position) AS choice
            FROM state JOIN merges USING (token, next_token)
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND position IS DISTINCT FROM place
)
SELECT word, token
FROM state
WHERE settled
ORDER BY word, position
