WITH spellings AS (SELECT NULL AS scope, id AS spelling FROM accident_reports)
SELECT * EXCLUDE (scope) FROM ${quality/variants_of_spellings}
