SELECT
    id, earlier_id AS primary_id, count(*) OVER (PARTITION BY id) AS candidates,
    gap_micros // 1000000 AS gap_seconds, gap_miles
FROM ${spatial/nearby_pairs}
WHERE gap_micros > 300e6 AND gap_miles <= 0.5
QUALIFY row_number() OVER (PARTITION BY id ORDER BY gap_micros, earlier_id) = 1
