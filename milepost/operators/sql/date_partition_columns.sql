SELECT id, start_time, year, month FROM ${sources/parquet_layer_scan}
