WITH RECURSIVE dense AS MATERIALIZED (
    SELECT [cell_y, cell_x] AS cell, * FROM ${spatial/grid_cells} WHERE accidents >= 3
),
touching AS MATERIALIZED (
    SELECT own.cell, near.cell AS other
    FROM dense AS own JOIN dense AS near ON abs(own.cell_y - near.cell_y) <= 1 AND abs(own.cell_x - near.cell_x) <= 1
),
reached AS (
    SELECT * FROM touching
    UNION
    SELECT reached.cell, touching.other FROM reached JOIN touching ON touching.cell = reached.other
)
SELECT
    cell_y, cell_x, accidents, zone[1] AS zone_y, zone[2] AS zone_x,
    count(*) OVER (PARTITION BY zone) AS zone_cells, sum(accidents) OVER (PARTITION BY zone)::BIGINT AS zone_accidents
FROM dense JOIN (SELECT cell, min(other) AS zone FROM reached GROUP BY cell) USING (cell)
