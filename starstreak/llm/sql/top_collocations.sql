-- Each language's strongest collocations, from a plain count of every phrase of up to five words.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT
            coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[.,;:!?\x0A-\x0D]'
            )) AS piece
        FROM documents
    )
), openings AS (
    SELECT lang, unnest(list_transform(range(len(words)), lambda i: words[i + 1 : i + 5])) AS words
    FROM pieces
), totals AS (
    SELECT lang, count(*) AS n FROM openings GROUP BY lang
), frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, array_to_string(words[1 : k], ' ') AS phrase
        FROM (SELECT *, unnest(range(1, len(words) + 1)) AS k FROM openings)
    )
    GROUP BY lang, phrase
    HAVING f >= 100
), candidates AS (
    SELECT lang, phrase, words, f AS a, unnest(range(1, len(words))) AS k
    FROM frequent AS own
    WHERE NOT EXISTS (
        SELECT 1
        FROM frequent AS longer
        WHERE longer.lang = own.lang AND longer.f = own.f AND longer.phrase <> own.phrase
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), scored AS (
    SELECT
        own.lang, own.phrase, a, head.f AS l, rest.f AS r, n,
        (1000 * a::HUGEINT * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM candidates AS own
    JOIN frequent AS head ON head.lang = own.lang AND head.words = own.words[1 : k]
    JOIN frequent AS rest ON rest.lang = own.lang AND rest.words = own.words[k + 1 :]
    JOIN totals ON totals.lang = own.lang
    QUALIFY row_number() OVER (PARTITION BY own.lang, own.phrase ORDER BY score, k) = 1
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
