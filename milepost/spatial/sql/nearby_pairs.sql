-- Every accident, paired with each that began up to an hour before it, itself included.
WITH silver AS ${plans/silver_rows}
SELECT
    later.id,
    earlier.id AS earlier_id,
    epoch_us(later.start_time) - epoch_us(earlier.start_time) AS gap_micros,
    2 * 3958.8 * asin(least(1, sqrt(
        pow(sin(radians(later.start_lat - earlier.start_lat) / 2), 2)
        + cos(radians(earlier.start_lat)) * cos(radians(later.start_lat))
            * pow(sin(radians(later.start_lng - earlier.start_lng) / 2), 2)
    ))) AS gap_miles
FROM silver AS later
JOIN silver AS earlier ON earlier.start_time BETWEEN later.start_time - INTERVAL 1 HOUR AND later.start_time
