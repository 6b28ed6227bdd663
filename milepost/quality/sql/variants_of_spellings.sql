-- Reads `spellings`, with one row of `scope` and `spelling` per report.
SELECT scope, spelling, reports, first(spelling) OVER text AS usual_spelling, first(reports) OVER text AS usual_reports
FROM (SELECT *, lower(trim(spelling, ' ' || chr(9))) AS folded, count(*) AS reports FROM spellings GROUP BY ALL)
WHERE folded <> ''
WINDOW text AS (PARTITION BY scope, folded ORDER BY reports DESC, spelling)
QUALIFY spelling <> usual_spelling
