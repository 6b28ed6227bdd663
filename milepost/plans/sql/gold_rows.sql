-- Gold without its processing time.
WITH cleaned AS ${plans/silver_rows}
SELECT * FROM ${plans/gold_of_cleaned}
