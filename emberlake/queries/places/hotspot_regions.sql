WITH RECURSIVE cells AS (
    SELECT
        floor((TRY_CAST(longitude::VARCHAR AS DECIMAL(9, 6)) * 1000000)::BIGINT / 2000)::BIGINT AS cell_x,
        floor((TRY_CAST(latitude::VARCHAR AS DECIMAL(9, 6)) * 1000000)::BIGINT / 2000)::BIGINT AS cell_y,
        count(*) AS incidents
    FROM (${located_rows})
    GROUP BY ALL
),
dense AS MATERIALIZED (SELECT *, [cell_x, cell_y] AS cell FROM cells WHERE incidents >= (SELECT avg(incidents) FROM cells)),
touching AS MATERIALIZED (
    SELECT a.cell AS source, b.cell AS target, b.incidents
    FROM dense a JOIN dense b ON b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1 AND abs(a.cell_y - b.cell_y) <= 1
),
reached(cell, member, member_incidents) AS (
    SELECT cell, cell, incidents FROM dense
    UNION
    SELECT cell, target, incidents FROM reached JOIN touching ON source = member
)
SELECT
    cell_x,
    cell_y,
    incidents,
    min(member)[1] AS region_x,
    min(member)[2] AS region_y,
    count(*) AS region_cells,
    sum(member_incidents)::BIGINT AS region_incidents
FROM dense JOIN reached USING (cell)
GROUP BY ALL
