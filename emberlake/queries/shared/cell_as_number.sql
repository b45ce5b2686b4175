-- A lambda that reads a text cell as a finite number.
lambda cell: CASE
    WHEN regexp_full_match(cell, '[[:space:]]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
        AND isfinite(TRY_CAST(cell AS DOUBLE))
    THEN TRY_CAST(cell AS DOUBLE)
END
