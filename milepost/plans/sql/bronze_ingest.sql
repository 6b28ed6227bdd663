SELECT *, year(start_time)::INT AS year, month(start_time)::INT AS month FROM ${sources/csv_scan_typed}
