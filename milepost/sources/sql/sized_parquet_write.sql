SELECT * FROM accident_reports
