"""Data quality checks for input data, audits of dropped rows, and imputation of missing values."""
