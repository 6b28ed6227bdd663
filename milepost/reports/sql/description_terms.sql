WITH words AS (
    SELECT severity, unnest(list_distinct(regexp_extract_all(lower(description), '\pL+'))) AS term
    FROM ${plans/silver_rows}
),
terms AS (
    SELECT severity, term, count(*) AS accidents, sum(count(*)) OVER (PARTITION BY term)::BIGINT AS all_accidents
    FROM words
    GROUP BY severity, term
)
SELECT
    severity,
    row_number() OVER (PARTITION BY severity ORDER BY accidents / all_accidents DESC, accidents DESC, term)::INT
        AS term_rank,
    term, accidents, all_accidents, accidents / all_accidents AS term_share
FROM terms
WHERE accidents >= 5
QUALIFY term_rank <= 20
