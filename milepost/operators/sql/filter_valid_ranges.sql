SELECT * FROM accident_reports
WHERE severity BETWEEN 1 AND 4 AND abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND NOT isnan(start_lat + start_lng)
