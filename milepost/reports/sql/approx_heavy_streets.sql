SELECT state, city, street, count(*) AS reports, sum(count(*)) OVER ()::BIGINT AS total_reports
FROM ${operators/clean_strings}
WHERE state <> '' AND city <> '' AND street <> ''
GROUP BY state, city, street
QUALIFY reports * 500 >= total_reports
