-- Byte-pair encoding of very long words, with the same tables and result as contract_pairs.sql.
--
-- One pair per step would take time in the square of the length. But if merges ascend in rank, a
-- pair can only be disturbed from within the longest token, `$reach` bytes, of either of its parts.
-- So every pair of least rank within that reach is contracted at once. In a run of equal pairs,
-- which overlap, every other one is taken, from the left.
WITH RECURSIVE state AS (
    SELECT word, position, token, false AS settled
    FROM word_bytes
    UNION ALL (
        WITH paired AS (
            SELECT *, lead(token) OVER (PARTITION BY word ORDER BY position) AS next_token
            FROM state
            WHERE NOT settled
        ), ranked AS (
            SELECT
                word, position, token, merged,
                coalesce(merged = min(merged) OVER nearby, false) AS is_least,
                merged IS DISTINCT FROM lag(merged) OVER in_order AS opens_run
            FROM paired LEFT JOIN merges USING (token, next_token)
            WINDOW in_order AS (PARTITION BY word ORDER BY position),
                nearby AS (in_order RANGE BETWEEN $reach PRECEDING AND 2 * $reach FOLLOWING)
        ), runs AS (
            SELECT *, count(*) FILTER (opens_run) OVER (PARTITION BY word ORDER BY position) AS run
            FROM ranked
        ), chosen AS (
            SELECT
                *, bool_and(is_least) OVER in_run AND row_number() OVER in_run % 2 = 1 AS contracts
            FROM runs
            WINDOW in_run AS (PARTITION BY word, run ORDER BY position)
        )
        SELECT
            word,
            position,
            CASE WHEN contracts THEN merged ELSE token END,
            count(merged) OVER (PARTITION BY word) = 0
        FROM chosen
        QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY position)
    )
)
SELECT word, token
FROM state
WHERE settled
ORDER BY word, position
