SELECT id, temperature_f, coalesce(temperature_f BETWEEN -50 AND 150, false) AS temp_valid FROM accident_reports
