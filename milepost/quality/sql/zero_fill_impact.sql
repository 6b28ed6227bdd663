SELECT
    upper(trim(state, ' ')) AS state,
    count(*) AS reports,
    count(*) FILTER (NOT isnan(temperature_f) AND temperature_f NOT BETWEEN 32 AND 100) AS extreme_measured,
    count(*) FILTER (temperature_f IS NULL OR isnan(temperature_f)) AS extreme_filled,
    count(*) FILTER (visibility_mi < 2) AS poor_measured,
    count(*) FILTER (visibility_mi IS NULL OR isnan(visibility_mi)) AS poor_filled,
    (extreme_filled + poor_filled) / nullif(extreme_measured + extreme_filled + poor_measured + poor_filled, 0)
        AS filled_flag_share
FROM accident_reports
GROUP BY 1
