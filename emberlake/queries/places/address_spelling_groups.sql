WITH spellings AS (
    SELECT address, count(*) AS incidents, array_to_string(list_sort(list_transform(
        string_split(translate(address, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '/'),
        lambda piece: trim(regexp_replace(piece, ' +', ' ', 'g'), ' ')
    )), '/') AS standard_form
    FROM staged_incidents
    WHERE address <> ''
    GROUP BY address
)
SELECT
    address,
    standard_form,
    first(address) OVER (PARTITION BY standard_form ORDER BY incidents DESC, address) AS preferred_address,
    incidents
FROM spellings
