-- The earliest logbook line of each tag, typed.
WITH cells AS (
    SELECT line_no, nullif(trim(COLUMNS(* EXCLUDE (line_no)), ' '), '') AS "\0" FROM logbook
), typed AS (
    SELECT tag, line_no, target,
           TRY_CAST(regexp_extract(COLUMNS('xpos|ypos'), '^[+-]?[0-9]+\z') AS INTEGER) AS "\0",
           CASE WHEN lower(skip) IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(skip) IN ('false', 'f', 'no', 'n', '0') THEN false END AS skip,
           IF(length(obs_time) = 19, try_strptime(obs_time, '%Y-%m-%d %H:%M:%S'), NULL) AS obs_time,
           disperser,
           list_filter(
               [TRY_CAST(regexp_extract(
                   COLUMNS('airmass|seeing|humidity|pressure|temperature|wind'),
                   '^[0-9.eE+-]+\z') AS DOUBLE)],
               lambda number: isfinite(number))[1] AS "\0"
    FROM cells
    WHERE tag IS NOT NULL
), tags AS (
    SELECT min(line_no) AS line_no, count(*) AS n_lines,
           count(DISTINCT (target, xpos, ypos, skip)) > 1 AS conflict
    FROM typed
    GROUP BY tag
)
SELECT typed.*, n_lines, conflict FROM typed JOIN tags USING (line_no)
