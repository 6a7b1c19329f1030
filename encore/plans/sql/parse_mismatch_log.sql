WITH {clean_interactions}
SELECT * FROM mismatch_records
