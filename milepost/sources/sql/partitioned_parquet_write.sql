SELECT year, month, count(*) AS row_count FROM ${sources/parquet_layer_scan} GROUP BY ALL
