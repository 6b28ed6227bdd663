SELECT
    (SELECT count(*) FROM accident_reports) AS rows_before,
    (SELECT count(*) FROM (SELECT DISTINCT id FROM accident_reports)) AS rows_after,
    (SELECT count(*) FROM accident_reports) - count(*) AS duplicates_removed
FROM (SELECT DISTINCT id FROM accident_reports)
