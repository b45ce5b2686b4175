-- The relation "raw" (text cells, and a struct "origin" that tells its rows apart) with missing cells as null.
SELECT origin, list_filter([COLUMNS(* EXCLUDE (origin))], lambda cell: cell NOT IN ('', ${null_token_list}))[1] AS "\0"
FROM raw
