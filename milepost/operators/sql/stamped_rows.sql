-- The stamped reports without their stamp.
SELECT id, start_time FROM accident_reports
