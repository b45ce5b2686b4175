-- The cells of "raw", and beside them each one as the identifier, time, number or point that it should be.
WITH cells AS (${missing_as_null}),
parsed AS (
    SELECT
        *,
        list_transform([COLUMNS('^(incident_number|call_number)$')], lambda cell: CASE
            WHEN regexp_full_match(cell, '[0-9]+([.]0)?') THEN coalesce(nullif(ltrim(split_part(cell, '.', 1), '0'), ''), '0')
            ELSE cell
        END)[1] AS "read_\1",
        list_transform([COLUMNS('^(incident_date|alarm_dttm)$')], ${cell_as_time})[1] AS "read_\1",
        list_transform(
            [COLUMNS('^(estimated_property_loss|acres_burned|suppression_units|.*_injuries|.*_fatalities)$')],
            ${cell_as_number}
        )[1] AS "read_\1",
        list_transform(
            regexp_extract_all(regexp_extract(point, '[(]([^()]*)', 1), '[^[:space:]\x{85}\p{Z}]+'),
            ${cell_as_number}
        ) AS point_numbers
    FROM cells
)
SELECT *, CASE WHEN point_numbers[1] IS NOT NULL AND point_numbers[2] IS NOT NULL THEN point_numbers END AS read_point
FROM parsed
