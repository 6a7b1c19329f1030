WITH {clean_interactions}
SELECT * FROM accepted_records
