-- One cleaned row per id of the relation `records`. Whole rows compare column by column, with nulls last.
SELECT * FROM ${plans/cleaned_records} AS candidate
QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_time DESC, candidate) = 1
