SELECT * EXCLUDE (source_file, line_no) FROM ${sources/records_by_position}
