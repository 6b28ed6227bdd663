WITH vectors AS (SELECT list_append(features, severity) AS v FROM ${ml/ml_training_vectors})
SELECT
    a.name AS variable_a, b.name AS variable_b, count(v) AS row_count,
    nullif(corr(v[a.position], v[b.position]), 'NaN') AS correlation
FROM ${ml/variable_names} AS a
JOIN ${ml/variable_names} AS b ON a.position < b.position
LEFT JOIN vectors ON true
GROUP BY ALL
