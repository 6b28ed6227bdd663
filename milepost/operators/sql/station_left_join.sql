SELECT * FROM accident_reports LEFT JOIN weather_stations USING (airport_code)
