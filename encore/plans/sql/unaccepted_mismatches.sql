WITH {clean_interactions}
SELECT * FROM unaccepted
