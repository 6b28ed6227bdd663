-- The rows that the model of clearance time predicts, with their actual minutes.
SELECT id, (epoch_us(end_time) - epoch_us(start_time)) / 60e6 AS minutes, split_name
FROM ${plans/silver_rows} JOIN ${ml/ml_train_test_split} USING (id)
WHERE minutes > 0 AND minutes <= 24 * 60
