SELECT
    id, trim(street, ' ') AS street, trim(city, ' ') AS city, trim(county, ' ') AS county,
    trim(timezone, ' ') AS timezone, upper(trim(state, ' ')) AS state, upper(trim(country, ' ')) AS country
FROM accident_reports
