-- The dispersers, with null for every value that isn't a positive number.
SELECT disperser,
       list_filter([COLUMNS(* EXCLUDE (disperser))],
                   lambda number: isfinite(number) AND number > 0)[1] AS "\0"
FROM dispersers
