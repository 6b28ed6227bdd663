-- Adding 0 makes -0 and 0 the same text.
WITH before AS ${plans/gold_rows},
after AS (SELECT * EXCLUDE (refreshed) FROM ${plans/gold_incremental_refresh}),
versions AS (
    SELECT * REPLACE (
        start_lat + 0 AS start_lat, start_lng + 0 AS start_lng, temperature_f + 0 AS temperature_f,
        humidity_pct + 0 AS humidity_pct, visibility_mi + 0 AS visibility_mi, wind_speed_mph + 0 AS wind_speed_mph,
        distance_mi + 0 AS distance_mi
    )
    FROM (SELECT * FROM before UNION ALL SELECT * FROM after)
),
differing AS (
    SELECT id, column_name
    FROM (SELECT COLUMNS(*)::VARCHAR FROM versions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    GROUP BY id, column_name
    HAVING count(DISTINCT [cell]) > 1
),
updates AS (
    SELECT id, string_agg(column_name, ',' ORDER BY position) AS changed_columns
    FROM differing
    JOIN (SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE SELECT * FROM before)) USING (column_name)
    GROUP BY id
)
SELECT id, 'update' AS change_kind, changed_columns FROM updates
UNION ALL SELECT id, 'insert', NULL FROM after ANTI JOIN before USING (id)
UNION ALL SELECT id, 'delete', NULL FROM before ANTI JOIN after USING (id)
