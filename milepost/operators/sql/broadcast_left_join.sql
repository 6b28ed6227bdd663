SELECT * FROM (SELECT id, state FROM ${operators/clean_strings}) LEFT JOIN state_profiles USING (state)
