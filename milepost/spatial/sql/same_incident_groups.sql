WITH RECURSIVE near AS MATERIALIZED (
    SELECT id, earlier_id FROM ${spatial/nearby_pairs} WHERE gap_micros <= 300e6 AND gap_miles <= 0.1
),
links AS (SELECT id, earlier_id AS other_id FROM near UNION SELECT earlier_id, id FROM near),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.id, links.other_id FROM reached JOIN links ON links.id = reached.other_id
)
SELECT
    reached.id, first(member.id ORDER BY start_time, member.id) AS incident_id, count(*) AS group_size,
    max(severity) AS max_severity
FROM reached JOIN ${plans/silver_rows} AS member ON member.id = reached.other_id
GROUP BY reached.id
