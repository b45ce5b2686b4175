-- A lambda that reads a text cell as a time in one of the standard formats.
lambda cell: CASE
    WHEN regexp_matches(cell, '(^|/)0000') THEN NULL
    WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.]\d{1,6})?)?')
    THEN TRY_CAST(cell AS TIMESTAMP)
    WHEN regexp_full_match(cell, '\d{4}/\d\d?/\d\d?( \d\d?:\d\d:\d\d( [AP]M)?)?')
    THEN try_strptime(cell, ['%Y/%m/%d', '%Y/%m/%d %H:%M:%S', '%Y/%m/%d %I:%M:%S %p'])
    WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d:\d\d( [AP]M)?)?')
    THEN try_strptime(cell, ['%m/%d/%Y', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %I:%M:%S %p'])
END
