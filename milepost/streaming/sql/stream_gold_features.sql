WITH cleaned AS ${plans/cleaned_feed}
SELECT * FROM ${plans/gold_of_cleaned}
