SELECT * FROM accident_reports
WHERE id IS NOT NULL AND severity IS NOT NULL AND start_time IS NOT NULL
    AND NOT isnan(start_lat) AND NOT isnan(start_lng)
