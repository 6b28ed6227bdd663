SELECT * FROM ${sources/parquet_layer_scan} WHERE start_time >= '2022-11-01' AND start_time < '2023-03-01'
