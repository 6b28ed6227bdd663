-- The file of every streamed record, without its load time.
SELECT id, source_file FROM ${sources/records_by_position}
