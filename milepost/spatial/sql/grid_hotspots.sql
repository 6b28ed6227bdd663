WITH cells AS ${spatial/grid_cells}
SELECT
    own.*,
    sum(near.accidents)::BIGINT AS area_accidents,
    own.accidents >= 3 AND count(*) FILTER (near.accidents >= own.accidents) = 1 AS is_peak
FROM cells AS own
JOIN cells AS near
    ON near.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1 AND near.cell_x BETWEEN own.cell_x - 1 AND own.cell_x + 1
GROUP BY own.cell_y, own.cell_x, own.accidents, own.severe_accidents
