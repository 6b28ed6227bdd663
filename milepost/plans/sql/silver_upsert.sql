WITH winners AS ${streaming/stream_silver_upsert}
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM ${plans/silver_rows} ANTI JOIN winners USING (id)
