WITH RECURSIVE links AS MATERIALIZED ${spatial/secondary_accidents},
chains AS (
    SELECT DISTINCT primary_id AS id, primary_id AS root_id, 0 AS depth
    FROM links
    WHERE primary_id NOT IN (SELECT id FROM links)
    UNION ALL
    SELECT links.id, root_id, depth + 1 FROM chains JOIN links ON links.primary_id = chains.id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS cascade_size FROM chains
