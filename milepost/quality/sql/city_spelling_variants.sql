WITH spellings AS (SELECT state AS scope, city AS spelling FROM ${plans/silver_rows})
SELECT scope AS state, * EXCLUDE (scope) FROM ${quality/variants_of_spellings}
